"""Jobs over wide integer readings: CSV to Parquet, null replacement, user functions, profiles.

The same result — value5, or 0 where it is missing — is computed three ways,
from fastest to slowest: a built-in expression (``fill_nulls``), a user
function per Arrow batch (``map_batches``) and a user function per record
(``map_rows``). Only the first stays inside Spark's generated code; the
other two exist for logic that expressions cannot state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.session import fresh_path
from sparkshape.sources.files import (
    INTEGER_TEXT,
    csv_field_text,
    read_csv,
    read_parquet,
    read_split,
    read_table,
    write_csv,
    write_parquet,
    write_split,
)

WIDTH = 10
VALUE_COLUMNS = [f"value{i}" for i in range(1, WIDTH + 1)]
# The declared schema of a headerless readings CSV: the id, then ten values, all nullable.
CSV_SCHEMA = "id INT, " + ", ".join(f"{c} INT" for c in VALUE_COLUMNS)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def value5_or_zero() -> Callable:
    """Example record function: field 5 of the record, or 0 when it is null.

    Built by a factory so the function travels to workers by value.
    """

    def fn(record):
        return 0 if record["value5"] is None else record["value5"]

    return fn


def value5_or_zero_batch() -> Callable:
    """Example batch function: column value5 of an Arrow record batch, nulls replaced by 0."""

    def fn(batch):
        import pyarrow.compute as pc

        return pc.fill_null(batch.column("value5"), 0)

    return fn


def fill_nulls(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Replace NULL by ``value`` in ``columns`` only; every other column is left as it is."""
    return df.na.fill(value, list(columns))


def map_rows(
    df: DataFrame,
    fn: Callable,
    return_type: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    keep: Sequence[str] = (),
    out: str = "value",
) -> DataFrame:
    """Apply ``fn`` to each whole record of ``columns`` (a Row, fields possibly None).

    Records reach Python in Arrow batches, but ``fn`` still runs once per row.
    Select the columns the function needs first: Spark cannot prune inside it.
    """
    call = F.udf(fn, return_type, useArrow=True)
    return df.select(*keep, call(F.struct(*[F.col(c) for c in columns])).alias(out))


def _batch_fn(fn: Callable, keep: list[str], out: str):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            result = fn(batch)
            arrays = [batch.column(k) for k in keep] + [result]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out])

    return run


def map_batches(
    df: DataFrame,
    fn: Callable,
    return_type: str,
    columns: Sequence[str] = VALUE_COLUMNS,
    keep: Sequence[str] = (),
    out: str = "value",
) -> DataFrame:
    """Apply ``fn`` to Arrow record batches of ``columns``; it returns one Arrow array per batch.

    Missing values arrive as Arrow nulls (no float conversion), and the result
    must have one entry per input record, in order.
    """
    keep = list(keep)
    inputs = df.select(*keep, *[c for c in columns if c not in keep])
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
        + [f"`{out}` {return_type}"]
    )
    return inputs.mapInArrow(_batch_fn(fn, keep, out), schema)


def project_columns(readings: DataFrame) -> DataFrame:
    """Keep, rename and add: ``id`` (reading_id), the ten values and ``n_missing`` per row."""
    missing = sum((F.col(c).isNull().cast("int") for c in VALUE_COLUMNS), F.lit(0))
    return readings.select(
        F.col("reading_id").alias("id"), *VALUE_COLUMNS, missing.cast("int").alias("n_missing")
    )


def _unpivot_columns(row: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per value column from a one-row table of ``<field>_<column>`` aggregates."""
    per_column = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}_{c}").alias(f) for f in fields])
        for c in VALUE_COLUMNS
    ]
    return row.select(F.explode(F.array(*per_column)).alias("x")).select("x.*")


def null_profile(readings: DataFrame) -> DataFrame:
    """Per value column: total rows, NULLs in the column, and rows whose ten values are all NULL.

    One scan and one global aggregate (each task sends a single partial row).
    """
    all_null = F.lit(True)
    for c in VALUE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    row = readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(all_null.cast("long")).alias("n_all_null_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"n_null_{c}") for c in VALUE_COLUMNS],
    )
    row = row.select(
        *[F.col("n_rows").alias(f"n_rows_{c}") for c in VALUE_COLUMNS],
        *[F.coalesce(F.col("n_all_null_rows"), F.lit(0)).alias(f"n_all_null_rows_{c}") for c in VALUE_COLUMNS],
        *[F.coalesce(F.col(f"n_null_{c}"), F.lit(0)).alias(f"n_null_{c}") for c in VALUE_COLUMNS],
    )
    return _unpivot_columns(row, ["n_rows", "n_null", "n_all_null_rows"])


def value_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per value column: non-NULL count and approximate median and 99th percentile.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most count / ``accuracy``.
    """
    aggs = []
    for c in VALUE_COLUMNS:
        aggs.append(F.count(c).alias(f"n_values_{c}"))
        aggs.append(F.percentile_approx(c, [0.5, 0.99], accuracy).alias(f"q_{c}"))
    row = readings.agg(*aggs).select(
        *[F.col(f"n_values_{c}") for c in VALUE_COLUMNS],
        *[F.col(f"q_{c}")[0].cast("int").alias(f"p50_{c}") for c in VALUE_COLUMNS],
        *[F.col(f"q_{c}")[1].cast("int").alias(f"p99_{c}") for c in VALUE_COLUMNS],
    )
    return _unpivot_columns(row, ["n_values", "p50", "p99"])


# --- raw CSV lines -----------------------------------------------------------------------------

def _is_int32(text: Column) -> Column:
    """True when ``text`` is a base-10 integer within signed 32 bits."""
    within = F.coalesce(text.try_cast("decimal(38,0)").between(INT_MIN, INT_MAX), F.lit(False))
    return text.rlike(INTEGER_TEXT) & within


def line_fault(line: Column, min_fields: int = WIDTH + 1, max_fields: int = WIDTH + 2) -> Column:
    """Why a raw readings line is unusable, or NULL when it is clean.

    The first that applies: ``empty``; ``field_count`` (outside
    ``min_fields``..``max_fields``); ``bad_id`` (field 1 not a 32-bit integer);
    ``bad_value`` (a non-empty value field that is not one). Fields past the
    eleventh and empty value fields are not checked.
    """
    fields = F.split(line, ",", -1)
    n = F.size(fields)
    texts = F.transform(fields, csv_field_text)
    values = F.slice(texts, 2, WIDTH)
    bad_value = F.exists(values, lambda t: (t != "") & ~_is_int32(t))
    return (
        F.when(line == "", F.lit("empty"))
        .when((n < min_fields) | (n > max_fields), F.lit("field_count"))
        .when(~_is_int32(F.element_at(texts, 1)), F.lit("bad_id"))
        .when(bad_value, F.lit("bad_value"))
    )


def quarantine_lines(lines: DataFrame, out_path: str) -> DataFrame:
    """Split raw lines into ``out_path/table=clean`` and ``out_path/table=quarantine`` (with each bad
    line's reason) in one pass, replacing both. Returns ``line_no, reason`` read back (reason NULL
    for clean lines)."""
    judged = lines.select("line_no", "line", line_fault(F.col("line")).alias("reason")).withColumn(
        "table", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_split(judged, out_path, "table")
    clean = read_split(judged, out_path, "table", "clean").select("line_no", "reason")
    bad = read_split(judged, out_path, "table", "quarantine").select("line_no", "reason")
    return clean.unionByName(bad)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring more than once, with their count and first and last line numbers."""
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("n") >= 2)
    )


# --- CSV files ---------------------------------------------------------------------------------


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless readings CSV under the declared eleven-integer schema; surplus fields ignored."""
    return read_csv(spark, path, CSV_SCHEMA)


def csv_to_parquet_fill(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """CSV readings to Parquet: the ten values, value5 NULL replaced by 0 (a built-in expression)."""
    rows = fill_nulls(read_readings_csv(spark, csv_path).select(*VALUE_COLUMNS), 0, ["value5"])
    write_parquet(rows, out_path, mode="overwrite")
    return read_parquet(spark, out_path)


def csv_to_parquet_row_function(
    spark: SparkSession, csv_path: str, out_path: str, fn: Callable | None = None
) -> DataFrame:
    """CSV readings to Parquet through ``fn`` applied to each whole record of the ten values."""
    rows = map_rows(read_readings_csv(spark, csv_path), fn or value5_or_zero(), "int")
    write_parquet(rows, out_path, mode="overwrite")
    return read_parquet(spark, out_path)


def csv_to_parquet_batch_function(
    spark: SparkSession, csv_path: str, out_path: str, fn: Callable | None = None
) -> DataFrame:
    """CSV readings to Parquet through ``fn`` applied to Arrow batches of the ten optional values."""
    rows = map_batches(read_readings_csv(spark, csv_path), fn or value5_or_zero_batch(), "int")
    write_parquet(rows, out_path, mode="overwrite")
    return read_parquet(spark, out_path)


def generate_rows(spark: SparkSession, n: int, width: int = WIDTH, null_every: int = 100) -> DataFrame:
    """Ids 1..n with every value column equal to the id, all NULL on each ``null_every``-th id."""
    value = F.when(F.col("id") % null_every != 0, F.col("id").cast("int"))
    return spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("id"), *[value.alias(f"value{i}") for i in range(1, width + 1)]
    )


def generate_csv(spark: SparkSession, n: int, path: str) -> DataFrame:
    """Write ``n`` generated rows as headerless CSV at ``path`` and read them back."""
    write_csv(generate_rows(spark, n), path)
    return read_readings_csv(spark, path)


# --- jobs over the readings tables -------------------------------------------------------------


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "readings")


def readings_project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The id, the ten values and the count of missing values per reading."""
    return project_columns(_readings(spark, sf_dir))


def readings_fill_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings with NULL value5 replaced by 0, all else unchanged."""
    return fill_nulls(_readings(spark, sf_dir), 0, ["value5"])


def readings_map_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """value5 or 0 per reading, through the record function."""
    return map_rows(_readings(spark, sf_dir), value5_or_zero(), "int", keep=["reading_id"])


def readings_map_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """value5 or 0 per reading, through the batch function."""
    return map_batches(_readings(spark, sf_dir), value5_or_zero_batch(), "int", keep=["reading_id"])


def readings_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per value column of readings."""
    return null_profile(_readings(spark, sf_dir))


def readings_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 99th percentile per value column of readings."""
    return value_quantiles_approx(_readings(spark, sf_dir))


def lines_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV line texts that occur more than once."""
    return repeated_lines(read_table(spark, sf_dir, "reading_lines"))


def lines_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw CSV lines judged clean or quarantined with a reason; both tables written."""
    return quarantine_lines(read_table(spark, sf_dir, "reading_lines"), fresh_path(spark, "reading-lines"))


def csv_generate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As many generated rows as readings holds, written as CSV and read back."""
    n = _readings(spark, sf_dir).count()
    return generate_csv(spark, n, fresh_path(spark, "generated-csv"))


# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.

_VALUES_SQL = ", ".join(VALUE_COLUMNS)
_ALL_NULL_SQL = " AND ".join(f"{c} IS NULL" for c in VALUE_COLUMNS)

PROJECT_COLUMNS_SQL = f"""
SELECT reading_id AS id, {_VALUES_SQL},
       {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in VALUE_COLUMNS)} AS n_missing
FROM readings
"""

FILL_NULLS_SQL = f"""
SELECT reading_id, {", ".join("coalesce(value5, 0) AS value5" if c == "value5" else c for c in VALUE_COLUMNS)}
FROM readings
"""

MAP_ROWS_SQL = "SELECT reading_id, coalesce(value5, 0) AS value FROM readings"

MAP_BATCHES_SQL = MAP_ROWS_SQL

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(*) FILTER (WHERE {_ALL_NULL_SQL}) AS n_all_null_rows FROM readings"
    for c in VALUE_COLUMNS
)

REPEATED_LINES_SQL = """
SELECT line, count(*) AS n, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM reading_lines GROUP BY line HAVING count(*) >= 2
"""

# Fields split at commas; spaces trimmed and one pair of quotes removed.
_FIELDS_SQL = "list_transform(string_split(line, ','), lambda f: trim(regexp_replace(trim(f), '^\"(.*)\"$', '\\1')))"
_IS_INT32_SQL = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"

LINE_FAULT_SQL = f"""
SELECT line_no,
       CASE WHEN line = '' THEN 'empty'
            WHEN len(fs) < 11 OR len(fs) > 12 THEN 'field_count'
            WHEN NOT {_IS_INT32_SQL.format(x="fs[1]")} THEN 'bad_id'
            WHEN len(list_filter(fs[2:11], lambda v: v <> '' AND NOT {_IS_INT32_SQL.format(x="v")})) > 0 THEN 'bad_value'
       END AS reason
FROM (SELECT line_no, line, {_FIELDS_SQL} AS fs FROM reading_lines)
"""

GENERATE_CSV_SQL = f"""
SELECT CAST(i AS INTEGER) AS id,
       {", ".join(f"CASE WHEN i % 100 <> 0 THEN CAST(i AS INTEGER) END AS {c}" for c in VALUE_COLUMNS)}
FROM range(1, (SELECT count(*) FROM readings) + 1) t(i)
"""
