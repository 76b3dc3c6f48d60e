"""Streaming jobs over landing batches of payloads and queue requests.

Each landing batch arrives as Parquet files; a checkpointed stream picks up
only new files on every run. State that must outlive a run — which payloads,
requests or JSON paths were already seen — lives in tables written by the
sinks, one folder per micro-batch, so a replayed micro-batch rewrites its own
folder and never doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.functions.json import parse_document
from sparkshape.functions.json_paths import count_in_documents, leaf_types, parse_with
from sparkshape.plans.payloads import validation_status
from sparkshape.plans.queue import with_message
from sparkshape.session import allow_repeated_json_keys
from sparkshape.sources.files import path_exists, read_parquet, write_parquet
from sparkshape.sources.typed import typed_folders, write_typed
from sparkshape.streaming.files import Sink, dedupe_sink, drain, parquet_stream, read_deduped

# Declared schemas of landed payload and queue-request files.
PAYLOAD_SCHEMA = "payload_id BIGINT, producer STRING, batch_no INT, received_at TIMESTAMP_NTZ, doc STRING"
REQUEST_SCHEMA = "request_id BIGINT, queue STRING, sent_at TIMESTAMP_NTZ, body STRING"

INGESTED_SCHEMA = (
    "payload_id BIGINT, producer STRING, first_batch INT, received_at TIMESTAMP_NTZ, doc STRING, status STRING, "
    "_table STRING, _batch_id BIGINT"
)


def run_stream(spark: SparkSession, landing_dir: str, schema: str, checkpoint: str, sink: Sink) -> None:
    """Process the landing files that are new since ``checkpoint`` through ``sink``, then stop."""
    drain(parquet_stream(spark, landing_dir, schema), checkpoint, sink=sink)


def ingest_sink(producers: DataFrame, table_path: str) -> Sink:
    """Validate payloads and keep each ``payload_id`` once, from the first batch it landed in.

    Each micro-batch writes valid rows to ``table_path/_batch_id=<id>/_table=clean`` and the
    rest to ``_table=quarantine`` beside it, in one pass; ``read_clean`` and ``read_quarantine``
    read only their own folders.
    """

    def judged(batch: DataFrame) -> DataFrame:
        allow_repeated_json_keys(batch.sparkSession)
        rows = batch.withColumnRenamed("batch_no", "first_batch")
        table = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
        return validation_status(rows, producers).withColumn("_table", table)

    return dedupe_sink(table_path, ["payload_id"], ["first_batch"], transform=judged, by=["_table"])


def read_ingested_payloads(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per ingested payload: ``payload_id, producer, first_batch, status``."""
    return read_deduped(spark, table_path, INGESTED_SCHEMA).select("payload_id", "producer", "first_batch", "status")


def read_clean(spark: SparkSession, table_path: str) -> DataFrame:
    """Ingested payloads with a valid document."""
    return read_deduped(spark, table_path, INGESTED_SCHEMA).where(F.col("_table") == "clean").drop("_table", "status")


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Ingested payloads refused, with their status."""
    return read_deduped(spark, table_path, INGESTED_SCHEMA).where(F.col("_table") == "quarantine").drop("_table")


def path_drift_sink(table_path: str) -> Sink:
    """Record, per producer, the batch in which each leaf path first appeared.

    Per micro-batch: count the documents having each (producer, path) per
    batch_no, keep the earliest batch per path, and skip paths already known
    from earlier micro-batches.
    """

    def first_seen(batch: DataFrame) -> DataFrame:
        paths = count_in_documents(
            batch, "doc", ["producer", "batch_no"], lambda nodes: {(path, None) for path, _ in leaf_types(nodes)}
        )
        return paths.drop("type").withColumnsRenamed({"batch_no": "first_batch", "n_docs": "n_docs_first"})

    return dedupe_sink(table_path, ["producer", "path"], ["first_batch"], transform=first_seen)


def read_path_drift(spark: SparkSession, table_path: str) -> DataFrame:
    """``producer, path, first_batch, n_docs_first`` of every path seen so far."""
    return read_deduped(spark, table_path).select("producer", "path", "first_batch", "n_docs_first")


def checksum_sink(table_path: str) -> Sink:
    """Checksum each queue request once, however many retries arrive and in whichever batch."""

    def checksummed(batch: DataFrame) -> DataFrame:
        return with_message(batch).select("request_id", "queue", "sent_at", "message", "checksum")

    return dedupe_sink(table_path, ["request_id"], ["sent_at"], transform=checksummed)


def read_checksums(spark: SparkSession, table_path: str) -> DataFrame:
    """``request_id, queue, message, checksum`` of every request seen so far."""
    return read_deduped(spark, table_path).select("request_id", "queue", "message", "checksum")


def typed_parse_sink(schemas: dict[str, str], out_dir: str) -> Sink:
    """Parse each micro-batch's valid documents with their producer's schema, inferred beforehand.

    Every producer has a typed table below ``out_dir/typed``, with a folder for each micro-batch;
    one job writes them all. Producers without a known schema go as they are to
    ``out_dir/_without_schema``; texts that are no documents are left out.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        allow_repeated_json_keys(batch.sparkSession)
        rows = batch.select("payload_id", "producer", "batch_no", "received_at", "doc")
        valid = rows.where(parse_document("doc").isNotNull())
        known = F.coalesce(F.col("producer").isin(list(schemas)), F.lit(False))
        write_parquet(valid.where(~known), f"{out_dir}/_without_schema/_batch_id={batch_id}", mode="overwrite")
        write_typed(valid, "producer", "doc", schemas, f"{out_dir}/typed", batch_id)

    return sink


def typed_summary(spark: SparkSession, schemas: dict[str, str], out_dir: str) -> DataFrame:
    """``producer, schema, n_rows, path`` of each producer's typed table written so far."""
    folders = typed_folders(schemas, f"{out_dir}/typed")
    written = sorted({folder.rpartition("/")[0] for folder in folders.values()})
    rows = []
    for path in written:
        if path_exists(spark, path):
            counts = read_parquet(spark, path, "payload_id bigint, kind int").groupBy("kind").count().collect()
            found = {f"{path}/kind={r['kind']}": r["count"] for r in counts}
            rows += [(p, schemas[p], found[folder], folder) for p, folder in folders.items() if folder in found]
    return spark.createDataFrame(sorted(rows), "producer string, schema string, n_rows bigint, path string")
