"""Session helpers: where jobs keep intermediate tables, and the settings JSON work needs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and job outputs live there, so
    they survive the loss of an executor and every node of a cluster can read
    them. A machine-local temporary folder would not.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: every task sees the local disk, so a private folder will do.
        import tempfile

        root = tempfile.mkdtemp(prefix="sparkshape-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/sparkshape/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(name: str) -> str:
    """A new catalog table name, so concurrent runs never share a table."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated object key.

    Spark reads this setting when it optimizes a plan, so it stays set for the
    session; without it a document with a repeated key does not parse at all.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def keep_case_distinct_fields(spark: SparkSession) -> None:
    """Treat field names that differ only in case as different fields.

    JSON keys such as ``userId`` and ``userid`` are distinct; without this,
    a typed table holding both cannot be written. Column references in the
    library always use their exact spelling, so nothing else changes.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once per session.

    Functions that run in workers are sent by reference to their module, so that
    what a worker has loaded (a vocabulary, say) serves its next tasks too. An
    executor that has the package installed isn't affected.
    """
    import os
    import tempfile
    import zipfile

    context = spark.sparkContext
    if getattr(context, "_sparkshape_sent", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    with tempfile.NamedTemporaryFile(prefix="sparkshape-", suffix=".zip", delete=False) as file:
        with zipfile.ZipFile(file, "w") as archive:
            for folder, _, names in os.walk(package):
                for name in sorted(n for n in names if n.endswith(".py")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(file.name)
    context._sparkshape_sent = True
