"""Catalog tables with a typed schema, and relational databases read over JDBC.

Parquet tables accept ``NOT NULL`` in their DDL without enforcing it, and
reject a whole insert when one value exceeds a ``VARCHAR`` limit. Inserts
here therefore check rows first: rows that break a constraint are set aside
with a reason, and only the rest reach the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.sources.files import path_exists

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def ensure_table(spark: SparkSession, name: str, ddl: str, path: str, partitioned_by: Sequence[str] = ()) -> None:
    """Create table ``name`` with columns ``ddl`` at ``path`` if it does not exist.

    Running it again neither fails nor touches the rows already in the table. A
    partitioned table also finds the partitions that lie at ``path`` already, so a
    session with a new catalog sees the rows of earlier ones.
    """
    partition = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{partition} LOCATION '{path}'")
    if partitioned_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(name)


def int_key_fault(col: Column) -> Column:
    """``null_id`` or ``id_out_of_range`` for a key that cannot be a NOT NULL INT; NULL otherwise."""
    return F.when(col.isNull(), F.lit("null_id")).when(~col.between(INT_MIN, INT_MAX), F.lit("id_out_of_range"))


def varchar_fault(col: Column, limit: int) -> Column:
    """``value_too_long`` when the text has more than ``limit`` characters (nothing trimmed)."""
    return F.when(F.char_length(col) > limit, F.lit("value_too_long"))


def insert_checked(df: DataFrame, name: str, fault: Column, overwrite_partition: dict | None = None) -> DataFrame:
    """Insert the rows of ``df`` for which ``fault`` is NULL into table ``name``, by position.

    Returns the refused rows with their ``reason``; nothing is written for
    them, and they never stop the other rows. With ``overwrite_partition``
    (``{column: value}``) the insert replaces that partition instead of adding
    to it, so running it twice leaves the same rows.
    """
    judged = df.withColumn("_reason", fault)
    accepted = judged.where(F.col("_reason").isNull()).drop("_reason")
    if overwrite_partition:
        view = f"_insert_{abs(hash((name, tuple(overwrite_partition.items()))))}"
        accepted.createOrReplaceTempView(view)
        spec = ", ".join(f"{k} = {int(v)}" for k, v in overwrite_partition.items())
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {view}")
        df.sparkSession.catalog.dropTempView(view)
    else:
        accepted.write.insertInto(name)
    return judged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``columns`` of a database table, in ``num_partitions`` parallel ranges of an integer column.

    Spark turns the bounds into range predicates whose first and last ranges
    are open-ended, so every row is read once even outside the bounds; the
    bounds only shape the split. Without ``bounds`` they are taken from the
    column's minimum and maximum, in one small query run by the database.
    """
    props = dict(properties or {})
    query = f"(SELECT {', '.join(columns)} FROM {table}) t"
    if partition_column is None:
        return spark.read.jdbc(url, query, properties=props)
    if bounds is None:
        edge = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
        ).first()
        bounds = (edge["lo"] or 0, edge["hi"] or 0)
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        query,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
