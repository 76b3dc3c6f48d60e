"""Loading submitted rows into the typed ``registry`` table.

The table is ``registry(id INT NOT NULL, value VARCHAR(255))``. A submitted
row is refused when its id is NULL or outside 32 bits, or its value is longer
than 255 characters; refused rows are reported with a reason and never stop
the load. The batch loader keeps a ledger of loaded batches and replaces a
batch's partition on a rerun, so stopping and restarting never loads a batch
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.session import fresh_name, fresh_path
from sparkshape.sources.files import path_exists, read_parquet, read_table, write_parquet
from sparkshape.sources.tables import ensure_table, insert_checked, int_key_fault, varchar_fault

REGISTRY_COLUMNS = "id INT NOT NULL, value VARCHAR(255)"
VALUE_LIMIT = 255
LEDGER_SCHEMA = "batch_no INT, n_submitted BIGINT, n_loaded BIGINT, n_rejected BIGINT, table_rows BIGINT"


def registry_fault(id_col: Column | None = None, value_col: Column | None = None) -> Column:
    """Why a submitted (id, value) cannot enter the registry, or NULL when it can."""
    id_col = F.col("id") if id_col is None else id_col
    value_col = F.col("value") if value_col is None else value_col
    return F.coalesce(int_key_fault(id_col), varchar_fault(value_col, VALUE_LIMIT))


def reject_report(inserts: DataFrame) -> DataFrame:
    """``insert_id, batch_no, reason`` for every submitted row the registry must refuse."""
    return inserts.select("insert_id", "batch_no", registry_fault().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def create_registry(spark: SparkSession, name: str, path: str) -> None:
    """Create the registry table at ``path`` unless it exists."""
    ensure_table(spark, name, REGISTRY_COLUMNS, path)


def insert_submitted(inserts: DataFrame, name: str) -> DataFrame:
    """Offer every submitted row to table ``name``; returns the refused rows with their reason."""
    return insert_checked(inserts.select("id", "value"), name, registry_fault())


def create_twice_with_first_batch(spark: SparkSession, inserts: DataFrame, name: str, path: str) -> DataFrame:
    """Create the registry, insert the valid rows of batch 1, create it again; return its content."""
    create_registry(spark, name, path)
    insert_submitted(inserts.where(F.col("batch_no") == 1), name)
    create_registry(spark, name, path)
    return spark.table(name)


def load_all(spark: SparkSession, inserts: DataFrame, name: str, path: str) -> DataFrame:
    """Create an empty registry and offer it every submitted row; return its content."""
    create_registry(spark, name, path)
    insert_submitted(inserts, name)
    return spark.table(name)


def value_lookup(registry: DataFrame) -> DataFrame:
    """Per stored id: its rows, the sorted distinct non-NULL values, and whether a NULL value is stored."""
    return registry.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("value")).alias("values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )


def latest_values(inserts: DataFrame) -> DataFrame:
    """``id, value, batch_no, insert_id`` of each id's last loadable row, as an upsert would leave it."""
    last = F.max(F.struct("batch_no", "insert_id", "value")).alias("last")
    loadable = inserts.where(registry_fault().isNull()).groupBy(F.col("id").cast("int").alias("id"))
    return loadable.agg(last).select("id", "last.value", "last.batch_no", "last.insert_id")


def batch_load(
    spark: SparkSession,
    inserts: DataFrame,
    name: str,
    work_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Create the registry if absent and load submitted rows batch by batch, in batch order.

    The table is partitioned by ``load_batch``; each batch's insert replaces
    its own partition. After a batch is in, a ledger row records it, and
    batches in the ledger are skipped: a rerun, or a resume after a stop,
    loads each batch once. Refused rows go to a reject table beside it.
    ``stop_after`` ends the run after that many newly loaded batches.
    Returns the ledger: ``batch_no, n_submitted, n_loaded, n_rejected, table_rows``.
    """
    ledger_path = f"{work_dir}/ledger"
    reject_path = f"{work_dir}/rejects"
    ensure_table(spark, name, REGISTRY_COLUMNS + ", load_batch INT", f"{work_dir}/table", ["load_batch"])
    done = set()
    if path_exists(spark, ledger_path):
        done = {r["batch_no"] for r in read_parquet(spark, ledger_path).select("batch_no").collect()}
    batches = [r["batch_no"] for r in inserts.select("batch_no").distinct().orderBy("batch_no").collect()]
    loaded_now = 0
    for b in batches:
        if b in done:
            continue
        if stop_after is not None and loaded_now >= stop_after:
            break
        rows = inserts.where(F.col("batch_no") == b).select("id", "value")
        refused = insert_checked(rows, name, registry_fault(), overwrite_partition={"load_batch": b})
        write_parquet(refused, f"{reject_path}/batch_no={b}", mode="overwrite")
        counts = rows.agg(
            F.count(F.lit(1)).alias("n_submitted"), F.count(F.when(registry_fault().isNull(), 1)).alias("n_loaded")
        ).first()
        table_rows = spark.table(name).count()
        entry = spark.createDataFrame(
            [(b, counts["n_submitted"], counts["n_loaded"], counts["n_submitted"] - counts["n_loaded"], table_rows)],
            LEDGER_SCHEMA,
        )
        write_parquet(entry.drop("batch_no"), f"{ledger_path}/batch_no={b}", mode="overwrite")
        loaded_now += 1
    return read_parquet(spark, ledger_path).select(
        F.col("batch_no").cast("int"), "n_submitted", "n_loaded", "n_rejected", "table_rows"
    )


# --- jobs over the registry_inserts table --------------------------------------------------------


def _inserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "registry_inserts")


def registry_table_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The registry after creating it, inserting batch 1 and creating it again."""
    return create_twice_with_first_batch(
        spark, _inserts(spark, sf_dir), fresh_name("registry"), fresh_path(spark, "registry")
    )


def registry_table_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The registry after offering it every submitted row."""
    return load_all(spark, _inserts(spark, sf_dir), fresh_name("registry"), fresh_path(spark, "registry"))


def registry_reject_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every submitted row the registry refuses, with the reason."""
    return reject_report(_inserts(spark, sf_dir))


def registry_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of a batch-by-batch load of all submitted rows."""
    return batch_load(spark, _inserts(spark, sf_dir), fresh_name("registry"), fresh_path(spark, "registry-load"))


def registry_value_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored id, its rows and values after loading every submitted row."""
    return value_lookup(registry_table_insert(spark, sf_dir))


def registry_latest_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per id, the value of the last submitted row that the registry accepts."""
    return latest_values(_inserts(spark, sf_dir))


# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.

_LOADABLE_SQL = (
    "id IS NOT NULL AND id BETWEEN -2147483648 AND 2147483647 AND (value IS NULL OR length(value) <= 255)"
)

REJECT_REPORT_SQL = """
SELECT insert_id, batch_no,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN id NOT BETWEEN -2147483648 AND 2147483647 THEN 'id_out_of_range'
            WHEN length(value) > 255 THEN 'value_too_long' END AS reason
FROM registry_inserts
WHERE id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647 OR length(value) > 255
"""

TABLE_INSERT_SQL = f"SELECT CAST(id AS INTEGER) AS id, value FROM registry_inserts WHERE {_LOADABLE_SQL}"

TABLE_CREATE_SQL = TABLE_INSERT_SQL + " AND batch_no = 1"

VALUE_LOOKUP_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))), []) AS "values",
       bool_or(value IS NULL) AS has_null
FROM registry_inserts WHERE {_LOADABLE_SQL} GROUP BY id
"""

BATCH_LOAD_SQL = f"""
SELECT batch_no, count(*) AS n_submitted,
       count(*) FILTER (WHERE {_LOADABLE_SQL}) AS n_loaded,
       count(*) FILTER (WHERE NOT coalesce({_LOADABLE_SQL}, false)) AS n_rejected,
       CAST(sum(count(*) FILTER (WHERE {_LOADABLE_SQL})) OVER (ORDER BY batch_no) AS BIGINT) AS table_rows
FROM registry_inserts GROUP BY batch_no
"""

LATEST_VALUE_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, value, batch_no, insert_id FROM registry_inserts WHERE {_LOADABLE_SQL}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, insert_id DESC) = 1
"""
