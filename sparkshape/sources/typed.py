"""Typed tables for JSON documents of many kinds, all written by one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkshape.functions.json import storable_ddl
from sparkshape.functions.json_paths import parse_with
from sparkshape.session import keep_case_distinct_fields
from sparkshape.sources.files import write_parquet

SCHEMAS_PER_JOB = 100  # keeps a plan small; more kinds are written by further jobs


def typed_values(kind: str, document: str, schemas: dict[str, str]) -> list[Column]:
    """One column for each kind, ``value_0``, ``value_1`` and so on, filled only in that kind's rows."""
    return [F.when(F.col(kind) == name, parse_with(document, ddl)).alias(f"value_{i}") for i, (name, ddl) in enumerate(schemas.items())]


def typed_folders(schemas: dict[str, str], path: str) -> dict[str, str]:
    """The folder below ``path`` that holds the table of each kind."""
    return {n: f"{path}/from={i - i % SCHEMAS_PER_JOB}/kind={i % SCHEMAS_PER_JOB}" for i, n in enumerate(schemas)}


def write_typed(
    df: DataFrame, kind: str, document: str, schemas: dict[str, str], path: str, batch_id: int | None = None
) -> dict[str, str]:
    """Parse each document with the schema of its kind and write a table for every kind.

    A file format has one schema for all rows of a job, so every kind has a column of its own.
    In the folder of a kind all others are NULL and take no room. Returns the folder of each
    kind; ``read_typed`` reads it as a table. Rows of unknown kinds and NULL are left out.

    With a ``batch_id`` the rows are added to tables that grow batch by batch; the same batch
    written again replaces itself.
    """
    keep_case_distinct_fields(df.sparkSession)
    names = list(schemas)
    rest = [c for c in df.columns if c not in (kind, document)]
    for start in range(0, len(names), SCHEMAS_PER_JOB):
        some = {n: schemas[n] for n in names[start : start + SCHEMAS_PER_JOB]}
        number = F.coalesce(*[F.when(F.col(kind) == n, F.lit(i)) for i, n in enumerate(some)])
        typed = df.where(F.col(kind).isin(list(some))).select(number.alias("kind"), *rest, *typed_values(kind, document, some))
        if batch_id is None:
            write_parquet(typed, f"{path}/from={start}", mode="overwrite", by=["kind"])
        else:
            batch = typed.withColumn("_batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            batch.partitionBy("kind", "_batch_id").parquet(f"{path}/from={start}")
    return typed_folders(schemas, path)


def read_typed(df: DataFrame, kind: str, document: str, schemas: dict[str, str], name: str, folder: str) -> DataFrame:
    """The table of one kind, as written from ``df``: its columns, and the parsed document as ``value``."""
    number = int(folder.rpartition("=")[2])
    rest = [df.schema[c] for c in df.columns if c not in (kind, document)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    read = df.sparkSession.read.schema(f"{schema}, value_{number} {storable_ddl(schemas[name])}").parquet(folder)
    return read.withColumnRenamed(f"value_{number}", "value")
