"""Jobs over a landing directory of Parquet files whose schema grows over time.

Version-1 files hold ``record_id, batch_no, value, column1``; from version 2
on, files add ``column2``. Files sit in nested folders (``batch=NN/...``),
read without turning folder names into columns. Batch reads see every file
present; stream reads see each file once, remembered in a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.operators.dedupe import keep_earliest
from sparkshape.sources.compaction import compact, read_current
from sparkshape.sources.files import read_parquet, read_table, write_parquet
from sparkshape.streaming.files import (
    Sink,
    batch_output_sink,
    dedupe_sink,
    drain,
    drain_each,
    parquet_stream,
    read_batch_outputs,
    read_deduped,
    source_file,
)

# Columns of the first file version, and of the current one (which adds column2).
SCHEMA_V1 = "record_id BIGINT, batch_no INT, value INT, column1 STRING"
SCHEMA_V2 = SCHEMA_V1 + ", column2 STRING"
V1_COLUMNS = ["record_id", "batch_no", "value", "column1"]
V2_COLUMNS = V1_COLUMNS + ["column2"]


def read_landed(spark: SparkSession, landing_dir: str, schema: str = SCHEMA_V1) -> DataFrame:
    """Every row now in the landing directory, under a declared schema."""
    return read_parquet(spark, landing_dir, schema=schema, recursive=True)


def read_landed_merged(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every row now landed, under the union of the files' schemas; older rows get NULL in newer columns.

    Merging reads every footer, so the result does not depend on which file
    Spark happens to look at first.
    """
    return read_parquet(spark, landing_dir, merge_schema=True, recursive=True).select(*V2_COLUMNS)


def snapshot_stats(spark: SparkSession, landing_dir: str, run: int) -> DataFrame:
    """``run, n_files, n_rows, value_sum`` of everything now in the landing directory."""
    rows = read_landed(spark, landing_dir).select("value", F.col("_metadata.file_path").alias("f"))
    return rows.agg(
        F.count_distinct("f").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value_sum"),
    ).select(F.lit(run).cast("int").alias("run"), "n_files", "n_rows", "value_sum")


def relanded_dedupe(drops: DataFrame) -> DataFrame:
    """Each record once, from the earliest batch (then earliest landing, then smallest file name)."""
    return keep_earliest(drops, ["record_id"], ["batch_no", "landed_at", "file_name"]).select(*drops.columns)


def file_stats_sink(landing_dir: str, out_path: str) -> Sink:
    """Per micro-batch: ``file_name, n_rows, value_sum`` of each file it brought."""

    def stats(batch: DataFrame, _batch_id: int) -> DataFrame:
        # Tasks pass on one row for each file, so one task can add them up, and there is nothing to adapt.
        # The session is this stream's own.
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", "1")
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
        return batch.groupBy(source_file(landing_dir).alias("file_name")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value_sum")
        )

    return batch_output_sink(out_path, stats)


def run_stats_sink(run: int, out_path: str) -> Sink:
    """Per micro-batch of run ``run``: its row count and sum of ``value``."""

    def stats(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.agg(
            F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value_sum")
        ).select(F.lit(run).cast("int").alias("run"), "n_rows", "value_sum")

    return batch_output_sink(f"{out_path}/run={run}", stats)


def file_schema_versions(spark: SparkSession, files: list[str]) -> DataFrame:
    """``f, schema_version`` per Parquet file: 2 when its footer has ``column2``, else 1.

    Reads one footer per file; used on the few files of one micro-batch.
    """
    rows = [(f, 2 if "column2" in spark.read.parquet(f).columns else 1) for f in files]
    return spark.createDataFrame(rows, "f string, schema_version int")


def version_counts_sink(out_path: str) -> Sink:
    """Per micro-batch: rows by ``batch_no`` and file schema version."""

    def counts(batch: DataFrame, _batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        tagged = batch.select("batch_no", F.col("_metadata.file_path").alias("f"))
        per_file = tagged.groupBy("f", "batch_no").agg(F.count(F.lit(1)).alias("n"))
        files = [r["f"] for r in tagged.select("f").distinct().collect()]
        versions = file_schema_versions(spark, files)
        return (
            per_file.join(versions, "f")
            .groupBy("batch_no", "schema_version")
            .agg(F.sum("n").alias("n_rows"))
        )

    return batch_output_sink(out_path, counts)


def ingest_sink(landing_dir: str, table_path: str) -> Sink:
    """Keep each record once across micro-batches and runs, from its first batch and file."""

    def with_file(batch: DataFrame) -> DataFrame:
        return batch.select(
            "record_id",
            F.col("batch_no").alias("first_batch"),
            source_file(landing_dir).alias("file_name"),
            "value",
            "column1",
            "column2",
        )

    return dedupe_sink(table_path, ["record_id"], ["first_batch", "file_name"], transform=with_file)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table: ``record_id, first_batch, value, column1, column2``."""
    return read_deduped(spark, table_path).select("record_id", "first_batch", "value", "column1", "column2")


def drain_landing(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    sink: Sink | None = None,
    sink_path: str | None = None,
    schema: str = SCHEMA_V2,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the landing directory's stream once over whatever is new since ``checkpoint``."""
    stream = parquet_stream(spark, landing_dir, schema, max_files_per_trigger=max_files_per_trigger)
    if sink is not None and sink_path is None:
        stream = stream.select("*", "_metadata")
    drain(stream, checkpoint, sink=sink, sink_path=sink_path)


def drain_landing_stats(
    spark: SparkSession, landing_dir: str, checkpoint: str, out_path: str, max_files_per_trigger: int | None = None
) -> None:
    """Write ``file_name, n_rows, value_sum`` of every file that is new since ``checkpoint``.

    Each folder of the landing directory is a stream of its own, and several run at a time.
    """

    def drain_folder(folder: str, key: str) -> None:
        sink = file_stats_sink(landing_dir, f"{out_path}/stream={key}")
        drain_landing(spark, folder, f"{checkpoint}/{key}", sink=sink, max_files_per_trigger=max_files_per_trigger)

    drain_each(spark, landing_dir, drain_folder)


def outputs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the batch sinks wrote, summed over micro-batches (none written gives no rows)."""
    return read_batch_outputs(spark, path, schema)


def files_by_batch(rows: DataFrame, name: str) -> DataFrame:
    """``batch_no`` and how many files hold its rows."""
    return rows.select("batch_no", F.col("_metadata.file_path").alias("f")).groupBy("batch_no").agg(F.count_distinct("f").alias(name))


def compact_landed(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Merge each batch's landed files into fewer; report files before and after, and the rows read back."""
    before = files_by_batch(read_landed(spark, landing_dir, SCHEMA_V2), "files_before")
    compact(spark, landing_dir, store_dir, SCHEMA_V2, "batch_no")
    rows = read_current(spark, landing_dir, store_dir, SCHEMA_V2)
    facts = rows.groupBy("batch_no").agg(
        F.count("*").alias("n_rows"), F.sum("value").alias("value_sum"), F.count("column2").alias("n_column2")
    )
    return before.join(files_by_batch(rows, "files_after"), "batch_no").join(facts, "batch_no")


def drops_relanded_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landed record once, from the earliest batch it arrived in."""
    return relanded_dedupe(read_table(spark, sf_dir, "drops"))


def relanded_files(drops: DataFrame) -> DataFrame:
    """Files whose records all occur in one file of an earlier batch, with the first such file.

    Any one record of a file leads to all the files that could hold it whole; only
    these are then compared record by record.
    """
    records = drops.select("batch_no", "file_name", "record_id").distinct()
    files = records.groupBy("batch_no", "file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("record_id").alias("record_id")
    )
    earlier = records.select(F.col("batch_no").alias("original_batch"), F.col("file_name").alias("original_file"), "record_id")
    candidates = files.join(earlier, "record_id").where("original_batch < batch_no").drop("record_id")
    shared = (
        candidates.join(records, ["batch_no", "file_name"])
        .join(earlier, ["original_batch", "original_file", "record_id"])
        .groupBy("batch_no", "file_name", "n_records", "original_batch", "original_file")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    first = F.min(F.struct("original_batch", "original_file")).alias("first")
    return (
        shared.where("n_shared = n_records")
        .groupBy("batch_no", "file_name", "n_records")
        .agg(first)
        .select(
            "batch_no",
            "file_name",
            "first.original_batch",
            "first.original_file",
            (F.col("batch_no") - F.col("first.original_batch")).alias("batches_later"),
            "n_records",
        )
    )


def drops_relanded_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each file that was landed again, and the earlier file whose records it repeats."""
    return relanded_files(read_table(spark, sf_dir, "drops"))


def write_each_over(batches: list[DataFrame], path: str) -> None:
    """Write each DataFrame over the previous one at ``path``; the last one's rows and schema remain."""
    for df in batches:
        write_parquet(df, path, mode="overwrite")


# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.

RELANDED_DEDUPE_SQL = """
SELECT record_id, batch_no, file_name, landed_at, schema_version, value, column1, column2
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY batch_no, landed_at, file_name) AS rn
      FROM drops)
WHERE rn = 1
"""

RELANDED_FILES_SQL = """
WITH r AS (SELECT DISTINCT batch_no, file_name, record_id FROM drops),
     f AS (SELECT batch_no, file_name, count(*) AS n_records FROM r GROUP BY ALL),
     shared AS (SELECT a.batch_no, a.file_name, b.batch_no AS original_batch, b.file_name AS original_file, count(*) AS n
                FROM r a JOIN r b ON a.record_id = b.record_id AND b.batch_no < a.batch_no GROUP BY ALL)
SELECT batch_no, file_name, original_batch, original_file, batch_no - original_batch AS batches_later, n_records
FROM shared JOIN f USING (batch_no, file_name) WHERE n = n_records
QUALIFY row_number() OVER (PARTITION BY batch_no, file_name ORDER BY original_batch, original_file) = 1
"""
