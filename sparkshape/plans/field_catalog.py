"""One catalogue of the fields in all JSON columns of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.functions.json_paths import ARRAY, EMPTY_ARRAY, EMPTY_OBJECT, OBJECT, Node, count_in_documents, known_leaves, merged_type
from sparkshape.plans.queue import with_message
from sparkshape.sources.files import read_table

SEEN = "SEEN"  # marks a path as present in a document, whatever its types there


def _leaves_of_containers(nodes: set[Node]) -> set[Node]:
    if not any(("$", kind) in nodes for kind in (OBJECT, EMPTY_OBJECT, ARRAY, EMPTY_ARRAY)):
        return set()
    leaves = known_leaves(nodes)
    return leaves | {(path, SEEN) for path, _ in leaves}


def field_catalog(documents: DataFrame) -> DataFrame:
    """``path, type, sources, n_docs`` of every leaf path in ``documents`` (``source``, ``doc``).

    Objects and arrays count as documents, other texts are skipped. The types of a path
    are merged over all sources: nulls and empty arrays yield, BIGINT with DOUBLE is DOUBLE
    and any other mix STRING. All sources are read in one pass, and only counts are shuffled.
    """
    counted = count_in_documents(documents, "doc", ["source"], _leaves_of_containers)
    seen = F.col("type") == SEEN
    return counted.groupBy("path").agg(
        merged_type(F.collect_set(F.when(~seen, F.col("type")))).alias("type"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.sum(F.when(seen, F.col("n_docs"))).alias("n_docs"),
    )


def json_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of the payloads, of the messages in queue requests and of the properties of events."""
    payloads = read_table(spark, tables_dir, "payloads").select(F.lit("payloads.doc").alias("source"), "doc")
    requests = with_message(read_table(spark, tables_dir, "queue_requests"))
    messages = requests.select(F.lit("queue_requests.body").alias("source"), F.col("message").alias("doc"))
    events = read_table(spark, tables_dir, "events")
    properties = events.select(F.lit("events.props").alias("source"), F.col("props").alias("doc"))
    return field_catalog(payloads.unionByName(messages).unionByName(properties))
