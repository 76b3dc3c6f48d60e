"""Incremental reads of a landing directory with Structured Streaming.

A file stream remembers, in its checkpoint, which files it has processed, so
each run sees only files added since the previous one. ``drain`` processes
everything available and stops (``availableNow``), which turns a stream into a
restartable incremental batch job.

``foreachBatch`` delivers a micro-batch at least once: after a failure the
same batch id comes again with the same rows. Every sink here writes its
output under ``batch_id=<id>`` in overwrite mode, so a replay replaces what
the first attempt wrote and nothing is counted twice. Nothing is collected to
the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sparkshape.operators.dedupe import keep_earliest
from sparkshape.sources.files import entries, path_exists, read_parquet, write_parquet

Sink = Callable[[DataFrame, int], None]
STREAMS = 16  # streams that drain the folders of a directory at a time


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """A Parquet directory as an unbounded table under a declared schema.

    Files missing a declared column give NULL there. ``recursive`` finds files
    in nested folders without reading folder names as partition values.
    ``max_files_per_trigger`` caps the files taken into one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def source_file(landing_dir: str) -> Column:
    """The path of the row's source file relative to ``landing_dir`` (from the file metadata column)."""
    folder = re.escape(landing_dir.rstrip("/").split("/")[-1])
    return F.regexp_extract(F.col("_metadata.file_path"), f"/{folder}/(.*)$", 1)


def drain(stream: DataFrame, checkpoint: str, sink: Sink | None = None, sink_path: str | None = None) -> None:
    """Process everything now available in ``stream``, then stop; block until the run ends.

    Progress is kept in ``checkpoint``: the next call with the same checkpoint
    starts after the files this one processed. Give either a batch function
    ``sink(df, batch_id)`` or ``sink_path`` for an exactly-once Parquet sink.
    A run that finds no new files never calls the sink.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    elif sink_path is not None:
        writer = writer.format("parquet").option("path", sink_path)
    else:
        raise ValueError("drain needs a sink or a sink_path")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain_each(spark: SparkSession, path: str, drain_one: Callable[[str, str], None], streams: int = STREAMS) -> None:
    """Drain everything directly in ``path``, each folder (or file) by a stream of its own; block until all end.

    Micro-batches of one stream wait for each other, those of different streams
    don't, so small micro-batches take less time in all. ``drain_one(part, key)``
    drains the path ``part``; ``key`` names it in every run, for its checkpoint and output.
    """
    with ThreadPoolExecutor(streams) as pool:
        runs = []
        for name in entries(spark, path):
            part = re.sub(r"([\\*?\[\]{}])", r"\\\1", name)  # Spark takes a path for a pattern
            runs.append(pool.submit(drain_one, f"{path}/{part}", hashlib.md5(name.encode()).hexdigest()))
    for run in runs:
        run.result()


def batch_output_sink(path: str, transform: Callable[[DataFrame, int], DataFrame]) -> Sink:
    """A sink writing ``transform(batch, batch_id)`` to ``path/batch_id=<id>``, replacing any earlier
    attempt of the same batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_parquet(transform(batch, batch_id), f"{path}/batch_id={batch_id}", mode="overwrite")

    return sink


def read_batch_outputs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything the batch sinks wrote under ``path``, with the ``batch_id`` column."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return read_parquet(spark, path)


def dedupe_sink(
    table_path: str,
    key: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    by: Sequence[str] = (),
) -> Sink:
    """A sink keeping one row per ``key`` in a table across micro-batches and runs.

    Within a micro-batch the row first by ``order`` wins; a key already in the
    table from an earlier batch is skipped (anti-join on the key). Batch ``b``
    writes only ``table_path/_batch_id=b`` and looks only at earlier batches,
    so a replay of ``b`` rewrites the same rows. Columns ``by`` become folders
    below it.
    """
    key, order = list(key), list(order)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = transform(batch) if transform is not None else batch
        first = keep_earliest(rows, key, order)
        if path_exists(spark, table_path):
            # A declared schema: a batch that died while writing may have left a folder without any file.
            schema = StructType(list(rows.schema.fields)).add("_batch_id", LongType())
            earlier = read_parquet(spark, table_path, schema).where(F.col("_batch_id") < batch_id).select(*key)
            first = first.join(earlier, key, "left_anti")
        write_parquet(first, f"{table_path}/_batch_id={batch_id}", mode="overwrite", by=by)

    return sink


def read_deduped(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The table written by ``dedupe_sink``, without its batch column.

    A table split into folders has no file at all while it has no rows; only a
    declared ``schema`` reads it then.
    """
    return read_parquet(spark, table_path, schema).drop("_batch_id")
