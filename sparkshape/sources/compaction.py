"""Compaction of a landing directory: many small Parquet files become fewer, without losing a row.

Landed files are never changed or removed. Rows of small files are first written aside. Only
then does one small file, a commit, say which files they replace. ``current_files`` lists
what counts now: landed and compacted files that no commit has replaced. A run that stops
before its commit leaves files that nobody reads, and the next run starts over.

Replaced files can be removed at any later time, by whoever owns the directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.session import fresh_name
from sparkshape.sources.files import path_exists, read_parquet, write_parquet

TARGET_BYTES = 128 * 1024 * 1024
COMMIT_SCHEMA = "folder STRING, replaced STRING"


def _by_key(files: Iterable[str], *folders: str) -> dict[str, str]:
    """Files by their path from the name of one of ``folders`` on, which stays the same however it is written."""
    keys = {}
    for file in map(unquote, files):
        for folder in folders:
            mark = f"/{folder.rstrip('/').rpartition('/')[2]}/"
            if mark in file:
                keys[mark + file.partition(mark)[2]] = file
                break
    return keys


def current_files(spark: SparkSession, landing_dir: str, store_dir: str, schema: str) -> list[str]:
    """The files that hold every row once: landed or compacted, and not replaced.

    The list is as long as the one that Spark itself makes to read a directory.
    """
    files = _by_key(read_parquet(spark, landing_dir, schema, recursive=True).inputFiles(), landing_dir)
    if path_exists(spark, f"{store_dir}/commits"):
        commits = read_parquet(spark, f"{store_dir}/commits", COMMIT_SCHEMA, recursive=True).collect()
        for folder in {c["folder"] for c in commits}:
            files |= _by_key(read_parquet(spark, f"{store_dir}/{folder}", schema, recursive=True).inputFiles(), store_dir)
        for commit in commits:
            files.pop(commit["replaced"], None)
    return sorted(files.values())


def read_current(spark: SparkSession, landing_dir: str, store_dir: str, schema: str) -> DataFrame:
    """All rows that landed, from the files that count now, under ``schema``."""
    files = current_files(spark, landing_dir, store_dir, schema)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def compact(spark: SparkSession, landing_dir: str, store_dir: str, schema: str, by: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of each value of ``by`` into fewer of about ``target_bytes``; return how many were replaced.

    Files with several values of ``by`` stay as they are, as do values with a single file.
    ``schema`` is the union of the files' schemas; a column that a file lacks becomes NULL.
    """
    rows = read_current(spark, landing_dir, store_dir, schema)
    if not rows.inputFiles():
        return 0
    file, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    files = rows.select(F.col(by).alias("value"), file, size).groupBy("file").agg(
        F.min("value").alias("value"), F.max("size").alias("size"), F.count_distinct("value").alias("n"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    pure = files.where("n = 1 and nulls = 0")
    groups = pure.groupBy("value").agg(F.count("*").alias("n_files"), F.sum("size").alias("size")).where("n_files > 1")
    parts = F.least(F.col("n_files") - 1, F.ceil(F.col("size") / target_bytes))
    plan = pure.select("file", "value").join(groups.select("value", parts.alias("parts")), "value").select("file", "parts")
    replaced = _by_key([r["file"] for r in plan.select("file").collect()], store_dir, landing_dir)
    if not replaced:
        return 0
    names = rows.columns
    moved = spark.read.schema(schema).parquet(*replaced.values()).select("*", file).join(plan, "file")
    # Rows are dealt by a hash of all their columns; equal rows stay together, and all of them are kept.
    moved = moved.withColumn("part", F.pmod(F.xxhash64(*names), "parts")).withColumn("group", F.col(by))
    folder = fresh_name("compacted")
    write_parquet(moved.repartition("group", "part").select(*names, "group", "part"), f"{store_dir}/{folder}", by=["group", "part"])
    commit = spark.createDataFrame([(folder, key) for key in replaced], COMMIT_SCHEMA)
    write_parquet(commit.coalesce(1), f"{store_dir}/commits/{folder}")
    return len(replaced)
