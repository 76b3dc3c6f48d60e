"""File sources and sinks: Parquet directories and headerless CSV.

Thin on purpose: these are the plain Spark calls, with the options the library
relies on written down in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from sparkshape.session import fresh_path


def table_path(base_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def entries(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders and files directly in ``path``, without those that Spark's readers ignore."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
    return [n for n in names if not n.startswith(".") and (not n.startswith("_") or "=" in n)]


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    merge_schema: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """All rows now in a Parquet directory.

    A declared ``schema`` reads files that lack some of its columns (they come
    back NULL) and ignores extra ones; it also avoids reading every footer.
    ``merge_schema`` instead unions the schemas found in the files' footers.
    ``recursive`` reads files in nested folders without treating folder names
    as partition values.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "append", by: Sequence[str] = ()) -> None:
    """Write rows as Parquet.

    ``append`` adds files next to the existing ones and creates the directory
    if needed; ``overwrite`` replaces the directory's rows and schema, whatever
    the session's partition overwrite mode is. Columns ``by`` become folders.
    """
    df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it from there, which cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A base-10 integer, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def csv_field_text(field: Column) -> Column:
    """The text of a CSV field: surrounding spaces ignored, one pair of double quotes removed."""
    trimmed = F.trim(field)
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    return F.trim(F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV under a declared schema.

    Fields are split at every comma, a field in double quotes is its inner text,
    spaces around a field or inside its quotes are ignored, empty fields and fields
    that do not convert are NULL without affecting the rest of the line (a quote that
    is never closed spoils its own field only), surplus fields are ignored and
    missing ones are NULL. Empty lines give no row.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.text(path).where("value <> ''").select(F.split("value", ",", -1).alias("fields"))

    def value(i: int) -> Column:
        text, kind = csv_field_text(F.get("fields", F.lit(i))), declared[i].dataType
        fits = text.rlike(INTEGER_TEXT) if isinstance(kind, IntegralType) else text != ""
        return F.when(fits, text.try_cast(kind)).alias(declared[i].name)

    return lines.select(*[value(i) for i in range(len(declared))])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as headerless CSV; NULL becomes an empty field."""
    df.write.mode(mode).option("header", "false").option("nullValue", "").option(
        "emptyValue", ""
    ).csv(path)


def write_split(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` once, one folder per value of column ``by`` (``path/<by>=<value>``), replacing it.

    Splitting a result into, say, a clean table and a quarantine this way
    computes it a single time instead of once per output. All folders are
    replaced, whatever the session's partition overwrite mode is.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)


def read_split(df: DataFrame, path: str, by: str, value: str) -> DataFrame:
    """One part of ``df`` as written by ``write_split``; an absent part reads as no rows."""
    part = f"{path}/{by}={value}"
    schema = df.drop(by).schema
    if not path_exists(df.sparkSession, part):
        return df.sparkSession.createDataFrame([], schema)
    return read_parquet(df.sparkSession, part, schema)
