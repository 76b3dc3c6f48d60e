"""A gate for landing batches of JSON documents: what fits a producer's known schema passes.

The known schema of a producer is a table of places and kinds of values, each with the first
batch that had it. Every micro-batch adds only what is new, so the table grows with the
variety of the documents, and a document is compared with the batches before its own.

Many documents have the same shape, that is, the same kinds of values at the same places.
Only distinct shapes are compared, place by place through a join, so neither a document nor a
producer's whole schema has to travel.

Each micro-batch replaces its own folders, first the state and then the documents. After a
stop the stream repeats the micro-batch, which reads only state of earlier ones and writes the
same rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkshape.functions.json import document_text, parse_document
from sparkshape.functions.json_paths import ARRAY, OBJECT, document_nodes, parent_path, type_of_kinds
from sparkshape.operators.dedupe import drop_copies
from sparkshape.session import allow_repeated_json_keys, send_package
from sparkshape.sources.files import path_exists, read_parquet, stored, write_parquet
from sparkshape.streaming.files import Sink

INVALID, FIRST, TYPE_CHANGE, NEW_FIELD, KNOWN = "invalid", "first", "type_change", "new_field", "known"
ACCEPTED = (FIRST, NEW_FIELD, KNOWN)
STATE_SCHEMA = "producer STRING, path STRING, type STRING, first_batch INT, _batch_id BIGINT"
JUDGED_SCHEMA = (
    "payload_id BIGINT, producer STRING, batch_no INT, received_at TIMESTAMP_NTZ, doc STRING, status STRING, _table STRING, _batch_id BIGINT"
)


def compare(places: Iterable[tuple[str, Sequence[str], Sequence[str] | None]]) -> str:
    """Whether a shape is known, adds fields or changes a type.

    ``places`` has, for each path of the shape, its own kinds and the known ones (None: a new
    path). What lies inside a place that is known as text can't change anything.
    """
    added, containers = False, {None}
    for path, kinds, known in sorted(places, key=lambda place: len(place[0])):
        if parent_path(path) not in containers:
            continue
        before, after = type_of_kinds(known or ()), type_of_kinds([*kinds, *(known or ())])
        if before is not None and before != after:
            return TYPE_CHANGE
        added |= known is None or before != after
        if after in (OBJECT, ARRAY):
            containers.add(path)
    return NEW_FIELD if added else KNOWN


def with_shapes(payloads: DataFrame) -> DataFrame:
    """``payloads`` with ``shape``, a digest that is NULL for texts that are no document, and ``nodes``.

    ``nodes`` lists places and kinds where a task meets a shape for the first time, and is NULL elsewhere.
    """
    import pyarrow as pa

    allow_repeated_json_keys(payloads.sparkSession)
    send_package(payloads.sparkSession)
    text = F.when(parse_document("doc").isNotNull(), document_text("doc"))
    rows = payloads.withColumn("_text", text)
    node = pa.struct([("path", pa.string()), ("type", pa.string())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, shapes, nodes = set(), [], []
            owners = zip(batch["producer"].to_pylist(), batch["batch_no"].to_pylist())
            for owner, doc in zip(owners, batch["_text"].to_pylist()):
                found = None if doc is None else sorted(document_nodes(doc))
                shape = found and blake2b(repr(found).encode(), digest_size=16).digest()
                new = found and (owner, shape) not in seen
                seen.add((owner, shape))
                shapes.append(shape)
                nodes.append([{"path": p, "type": k} for p, k in found] if new else None)
            columns = [*batch.columns[:-1], pa.array(shapes, pa.binary()), pa.array(nodes, pa.list_(node))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "shape", "nodes"])

    added = StructType.fromDDL("shape BINARY, nodes ARRAY<STRUCT<path: STRING, type: STRING>>")
    schema = StructType([*payloads.schema.fields, *added.fields])
    return rows.mapInArrow(describe, schema)


def judge_shapes(shapes: DataFrame, known: DataFrame) -> DataFrame:
    """``producer, batch_no, shape, status`` of distinct shapes (with ``nodes``).

    ``known`` has ``producer, path, type, first_batch``; only batches before a shape's own count.
    """
    places = shapes.select("producer", "batch_no", "shape", F.inline("nodes"))
    places = places.groupBy("producer", "batch_no", "shape", "path").agg(F.collect_set("type").alias("kinds"))
    wanted = places.select("producer", "batch_no", "path").distinct()
    earlier = wanted.join(known, ["producer", "path"]).where("first_batch < batch_no")
    earlier = earlier.groupBy("producer", "batch_no", "path").agg(F.collect_set("type").alias("known"))
    joined = places.join(earlier, ["producer", "batch_no", "path"], "left")
    status = F.udf(lambda rows: compare([(r["path"], r["kinds"], r["known"]) for r in rows]), "string")
    compared = joined.groupBy("producer", "batch_no", "shape").agg(F.collect_list(F.struct("path", "kinds", "known")).alias("places"))
    begun = known.groupBy("producer").agg(F.min("first_batch").alias("begun"))
    first = F.col("begun").isNull() | (F.col("begun") >= F.col("batch_no"))
    return compared.join(begun, "producer", "left").select(
        "producer", "batch_no", "shape", F.when(first, FIRST).otherwise(status("places")).alias("status")
    )


def gate_sink(out_path: str, state_path: str) -> Sink:
    """Judge the documents of each micro-batch, and keep the known schemas at ``state_path``.

    Writes ``out_path/_batch_id=<id>/_table=accepted`` and ``_table=quarantine``, one row for each payload.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        described = stored(with_shapes(drop_copies(batch, ["payload_id"])), "shapes")
        shapes = described.where(F.col("nodes").isNotNull()).dropDuplicates(["producer", "batch_no", "shape"])
        found = shapes.select("producer", "batch_no", F.inline("nodes"))
        found = found.groupBy("producer", "path", "type").agg(F.min("batch_no").alias("first_batch"))
        state = read_state(spark, state_path).where(F.col("_batch_id") < batch_id).drop("_batch_id")
        new = found.join(state, ["producer", "path", "type"], "left_anti")
        write_parquet(new, f"{state_path}/_batch_id={batch_id}", mode="overwrite")
        known = read_state(spark, state_path).where(F.col("_batch_id") <= batch_id).drop("_batch_id")
        statuses = judge_shapes(shapes, known)
        judged = described.drop("nodes").join(statuses, ["producer", "batch_no", "shape"], "left")
        judged = judged.drop("shape").withColumn("status", F.coalesce("status", F.lit(INVALID)))
        table = F.when(F.col("status").isin(*ACCEPTED), "accepted").otherwise("quarantine")
        write_parquet(judged.withColumn("_table", table), f"{out_path}/_batch_id={batch_id}", mode="overwrite", by=["_table"])

    return sink


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The places and kinds known so far, by producer."""
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], STATE_SCHEMA)
    return read_parquet(spark, state_path, STATE_SCHEMA)


def read_judged(spark: SparkSession, out_path: str, table: str | None = None) -> DataFrame:
    """All judged payloads with their status, or those of ``accepted`` or ``quarantine`` alone."""
    rows = read_parquet(spark, out_path, JUDGED_SCHEMA)
    return (rows if table is None else rows.where(F.col("_table") == table)).drop("_table", "_batch_id")
