"""Jobs over ``payloads``: JSON documents delivered by many producers.

Paths, types and schemas are counted in the task that reads the documents
(``functions.json_paths``), so only those counts are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.functions.json import STRING_LITERAL, document_status, document_text, parse_document, root_kind
from sparkshape.functions.json_paths import (
    ARRAY,
    EMPTY_ARRAY,
    OBJECT,
    SCALARS,
    count_in_documents,
    document_nodes,
    document_summary,
    json_path_types,
    json_schema_agg,
    losing_places,
    merge_summaries,
    merged_type,
    schema_ddl,
    shown,
)
from sparkshape.functions.json_walk import concrete_leaves, repeated_key_count
from sparkshape.operators.dedupe import drop_copies
from sparkshape.operators.windows import running_count
from sparkshape.session import allow_repeated_json_keys, fresh_path, send_package
from sparkshape.sources.files import read_parquet, read_split, read_table, stored, write_parquet, write_split
from sparkshape.sources.typed import write_typed

# First day of landing week 1; batches are numbered by 7-day weeks from it.
LANDING_CALENDAR_START = "2026-03-02"


def _payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    allow_repeated_json_keys(spark)
    return read_table(spark, sf_dir, "payloads")


def path_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, every leaf path with its type and the number of documents having it."""
    return json_path_types(_payloads(spark, sf_dir), "doc", ["producer"])


def schema_merge_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer and path, the leaf types of all landing batches merged into one.

    Nulls and the placeholder of an empty array carry no type. The sets of types
    are united over the batches, so the result does not depend on their order.
    """
    per_batch = json_path_types(_payloads(spark, sf_dir), "doc", ["producer", "batch_no"], known_only=True)
    return per_batch.groupBy("producer", "path").agg(
        merged_type(F.collect_set("type")).alias("type"), F.count_distinct("batch_no").cast("int").alias("n_batches")
    )


def type_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leaf paths whose type differs between documents of one producer.

    A path that is a container in some document counts as OBJECT or ARRAY
    there. Nulls, empty arrays and empty objects carry no type.
    """

    def typed(nodes):
        known = {(shown(path), kind) for path, kind in nodes if kind in SCALARS | {OBJECT, ARRAY}}
        return known | {(path, None) for path, _ in known}  # counts each document once for a path

    counts = count_in_documents(_payloads(spark, sf_dir), "doc", ["producer"], typed)
    return (
        counts.groupBy("producer", "path")
        .agg(F.array_sort(F.collect_set("type")).alias("types"), _documents().alias("n_docs"))
        .where(F.size("types") >= 2)
    )


def _documents() -> Column:
    """Aggregate: the documents counted under the type NULL, which stands for any."""
    return F.max(F.when(F.col("type").isNull(), F.col("n_docs")))


def field_fill_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer and path, the share of valid documents holding a non-null value there."""

    def filled(nodes):
        # The path NULL counts the producer's valid documents in the same pass.
        return {(shown(path), None) for path, kind in nodes if kind in SCALARS} | ({(None, None)} if nodes else set())

    counts = count_in_documents(_payloads(spark, sf_dir), "doc", ["producer"], filled)
    n_valid = F.max(F.when(F.col("path").isNull(), F.col("n_docs"))).over(Window.partitionBy("producer"))
    return (
        counts.withColumn("n_valid", n_valid)
        .where(F.col("path").isNotNull())
        .select(
            "producer",
            "path",
            F.col("n_docs").alias("n_present"),
            "n_valid",
            (F.col("n_docs") / F.col("n_valid")).alias("fill_rate"),
        )
    )


def case_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Object key paths that differ only in letter case within a producer's documents."""

    def spellings(nodes):
        keys = {shown(path) for path, _ in nodes if path != "$" and not path.endswith("[]")}
        return {(key.lower(), key) for key in keys} | {(key.lower(), None) for key in keys}

    counts = count_in_documents(_payloads(spark, sf_dir), "doc", ["producer"], spellings)
    return (
        counts.groupBy("producer", F.col("path").alias("folded"))
        .agg(F.array_sort(F.collect_set("type")).alias("spellings"), _documents().alias("n_docs"))
        .where(F.size("spellings") >= 2)
    )


def schemas_of(payloads: DataFrame) -> DataFrame:
    """``producer, n_docs, schema``: one Spark DDL type per producer covering all its valid documents."""
    return json_schema_agg(payloads, "doc", ["producer"])


def schema_by_producer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, one Spark DDL type covering every valid document it sent."""
    return schemas_of(_payloads(spark, sf_dir))


def schemas_by_batch_window(payloads: DataFrame, summary_path: str, batches: int = 3) -> DataFrame:
    """``producer, first_batch, last_batch, n_docs, schema`` over every ``batches`` neighbouring landing batches.

    Documents are read once: each batch is summed up by itself, the summaries are stored at
    ``summary_path``, and those of a window are merged.
    """
    write_parquet(document_summary(payloads, "doc", ["producer", "batch_no"]), summary_path, mode="overwrite")
    summary = read_parquet(payloads.sparkSession, summary_path)
    # One row for each landing batch: few enough to be ordered in one task.
    order = Window.orderBy("batch_no").rowsBetween(1 - batches, 0)
    inside = summary.select("batch_no").distinct().select(F.collect_list("batch_no").over(order).alias("inside"))
    windows = inside.where(F.size("inside") == batches).select(
        F.array_min("inside").alias("first_batch"), F.array_max("inside").alias("last_batch"), F.explode("inside").alias("batch_no")
    )
    merged = merge_summaries(summary.join(windows, "batch_no"), ["producer", "first_batch", "last_batch"])
    return merged.where("n_docs > 0").select("producer", "first_batch", "last_batch", "n_docs", schema_ddl("nodes").alias("schema"))


def schema_by_batch_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, the schema over each three neighbouring landing batches."""
    return schemas_by_batch_window(_payloads(spark, sf_dir), fresh_path(spark, "batch-summaries"))


def parse_coverage_of(payloads: DataFrame) -> DataFrame:
    """``producer, n_valid, n_covered, coverage``: documents that lose no value under their producer's schema.

    Only an empty array can be lost, where other documents have a number, a boolean or an
    object. So only documents with an empty array in a producer with such places are looked at again.
    """
    merged = merge_summaries(document_summary(payloads, "doc", ["producer"]), ["producer"]).where("n_docs > 0")
    send_package(payloads.sparkSession)
    places = F.udf(lambda nodes: losing_places(nodes), "array<string>")
    merged = merged.select("producer", F.col("n_docs").alias("n_valid"), places("nodes").alias("places"))
    merged = stored(merged, "losing-places")

    @F.pandas_udf("boolean")
    def loses(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([any((p, EMPTY_ARRAY) in nodes for p in ps) for ps, nodes in zip(places, map(document_nodes, texts))], dtype=bool)

    suspects = payloads.where(F.col("doc").rlike(r"\[\s*\]") & parse_document("doc").isNotNull())
    suspects = suspects.select("producer", document_text("doc").alias("doc")).join(merged.where(F.size("places") > 0), "producer")
    lost = suspects.where(loses("doc", "places")).groupBy("producer").agg(F.count("*").alias("n_lost"))
    covered = F.col("n_valid") - F.coalesce("n_lost", F.lit(0))
    return merged.join(lost, "producer", "left").select(
        "producer", "n_valid", covered.alias("n_covered"), (covered / F.col("n_valid")).alias("coverage")
    )


def parse_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, the share of valid documents that its schema holds without loss."""
    return parse_coverage_of(_payloads(spark, sf_dir))


def _with_root_kind(payloads: DataFrame) -> DataFrame:
    """``producer, doc, root_kind`` of the valid documents."""
    kind = root_kind(F.col("doc"), parse_document("doc"))
    return payloads.select("producer", "doc", kind.alias("root_kind")).where(F.col("root_kind").isNotNull())


def schema_by_root_kind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One schema over all valid documents of the table, per root kind (object, array, scalar)."""
    return json_schema_agg(_with_root_kind(_payloads(spark, sf_dir)), "doc", ["root_kind"])


def schema_by_team(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One schema per owning team and root kind, over documents matching their producer's root kind."""
    producers = read_table(spark, sf_dir, "producers").select("producer", "owner_team", "root_kind")
    docs = _with_root_kind(_payloads(spark, sf_dir)).join(producers, ["producer", "root_kind"])
    return json_schema_agg(docs, "doc", ["owner_team", "root_kind"])


def _distinct_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_copies(_payloads(spark, sf_dir), ["payload_id"])


def validation_status(payloads: DataFrame, producers: DataFrame) -> DataFrame:
    """Each payload row with ``status``: null, blank, malformed, unknown_producer, root_mismatch or valid."""
    declared = producers.select("producer", F.col("root_kind").alias("_declared"))
    parsed = payloads.withColumn("_v", parse_document("doc"))
    joined = parsed.join(declared, "producer", "left")
    status = F.coalesce(
        document_status(F.col("doc"), F.col("_v")),
        F.when(F.col("_declared").isNull(), F.lit("unknown_producer")),
        F.when(root_kind(F.col("doc"), F.col("_v")) != F.col("_declared"), F.lit("root_mismatch")),
        F.lit("valid"),
    )
    return joined.withColumn("status", status).drop("_v", "_declared")


def validate_quarantine_to(payloads: DataFrame, producers: DataFrame, out_path: str) -> DataFrame:
    """Write valid payloads, one per ``payload_id``, to ``out_path/table=clean`` and the rest with
    their status to ``out_path/table=quarantine``, in one pass; both are replaced on every run.
    Returns ``payload_id, producer, batch_no, status`` read back from the two outputs."""
    judged = validation_status(drop_copies(payloads, ["payload_id"]), producers).withColumn(
        "table", F.when(F.col("status") == "valid", F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_split(judged, out_path, "table")
    columns = ["payload_id", "producer", "batch_no", "status"]
    clean = read_split(judged, out_path, "table", "clean").select(*columns)
    bad = read_split(judged, out_path, "table", "quarantine").select(*columns)
    return clean.unionByName(bad)


def validate_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every delivered payload and split the table into a clean part and a quarantine."""
    return validate_quarantine_to(
        _payloads(spark, sf_dir), read_table(spark, sf_dir, "producers"), fresh_path(spark, "payload-validation")
    )


def batch_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer and landing batch: rows, distinct ids, redeliveries, invalid and late rows."""
    p = _payloads(spark, sf_dir)
    week = F.floor(F.datediff(F.to_date("received_at"), F.lit(LANDING_CALENDAR_START).cast("date")) / 7) + 1
    return (
        p.groupBy("producer", "batch_no")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("payload_id").alias("n_ids"),
            F.sum(document_status(F.col("doc")).isNotNull().cast("long")).alias("n_invalid"),
            F.sum((F.col("batch_no") > week).cast("long")).alias("n_late"),
        )
        .select(
            "producer",
            "batch_no",
            "n_rows",
            "n_ids",
            (F.col("n_rows") - F.col("n_ids")).alias("n_redelivered"),
            "n_invalid",
            "n_late",
        )
    )


def redelivery_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each payload once, all columns unchanged; written as a table that a rerun replaces."""
    out = fresh_path(spark, "payloads-deduplicated")
    write_parquet(_distinct_payloads(spark, sf_dir), out, mode="overwrite")
    return read_parquet(spark, out)


def top_level_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, the ten most frequent top-level keys of its object documents."""
    docs = _payloads(spark, sf_dir).select("producer", "doc", parse_document("doc").alias("_v"))
    keys = F.map_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    counts = (
        docs.where(root_kind(F.col("doc"), F.col("_v")) == "object")
        .select("producer", F.explode(keys).alias("key_name"))
        .groupBy("producer", "key_name")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    rank = F.row_number().over(
        Window.partitionBy("producer").orderBy(F.desc("n_docs"), F.asc("key_name"))
    )
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= 10)
        .select("producer", "rank", "key_name", "n_docs")
    )


def distinct_docs_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, an estimate (about 1% standard error) of its distinct document texts."""
    p = _payloads(spark, sf_dir).where(F.col("doc").isNotNull())
    return p.groupBy("producer").agg(
        F.approx_count_distinct(document_text("doc"), 0.01).alias("approx_distinct")
    )


def doc_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer, approximate median, 90th and 99th percentile of document length in characters."""
    p = _payloads(spark, sf_dir).where(F.col("doc").isNotNull())
    q = F.percentile_approx(F.length(document_text("doc")), [0.5, 0.9, 0.99], 10000)
    return p.groupBy("producer").agg(q.alias("q")).select(
        "producer",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def producer_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer and day: distinct payloads, how many hold a valid document, and their characters."""
    # Copies are dropped after each text is reduced to two numbers, so that no text is shuffled.
    measured = _payloads(spark, sf_dir).select(
        "payload_id",
        "producer",
        F.to_date("received_at").alias("day"),
        parse_document("doc").isNotNull().cast("long").alias("valid"),
        F.length("doc").alias("chars"),
    )
    return drop_copies(measured, ["payload_id"]).groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.sum("valid").alias("n_valid"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("long").alias("n_chars"),
    )


def flatten_leaves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per payload and leaf: its concrete path, type and value as written."""
    p = _distinct_payloads(spark, sf_dir).select("payload_id", "doc")
    valid = p.where(parse_document("doc").isNotNull()).select("payload_id", document_text("doc").alias("t"))
    return valid.select("payload_id", F.explode(concrete_leaves(F.col("t"))).alias("x")).select(
        "payload_id", F.col("x.path").alias("path"), F.col("x.type").alias("type"), F.col("x.value").alias("value")
    )


def _key_count(text: Column) -> Column:
    """How many object keys a valid document has: its string literals with a colon after them."""
    literals = F.regexp_extract_all(text, F.lit(STRING_LITERAL + r"\s*:?"), 0)
    return F.size(F.filter(literals, lambda x: x.endswith(":") & ~x.endswith('"')))


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payloads whose document repeats a key inside one object, with how many keys repeat.

    Parsing keeps one value per key, so a document whose text has more keys
    than its parsed form had a repeat. Only those few documents are walked in
    Python to count the repeated keys exactly.
    """
    p = _distinct_payloads(spark, sf_dir).select("payload_id", "producer", "doc")
    parsed = p.select("payload_id", "producer", document_text("doc").alias("t"), parse_document("doc").alias("_v"))
    candidates = parsed.where(F.col("_v").isNotNull() & (_key_count(F.col("t")) > _key_count(F.to_json("_v"))))
    counted = candidates.select("payload_id", "producer", repeated_key_count(F.col("t")).alias("n_repeated"))
    return counted.where(F.col("n_repeated") > 0)


def infer_and_parse_to(payloads: DataFrame, out_dir: str) -> DataFrame:
    """Infer each producer's schema, parse its documents with it and write one typed table per producer.

    Valid documents are written once and read twice; the number of jobs doesn't grow with the
    producers. Returns one row per producer: ``producer, n_docs, schema, path``.
    """
    spark = payloads.sparkSession
    staged = f"{out_dir}/_valid"
    docs = payloads.where(parse_document("doc").isNotNull())
    write_parquet(docs.select("payload_id", "producer", "batch_no", "received_at", "doc"), staged, mode="overwrite")
    docs = read_parquet(spark, staged)
    schemas = schemas_of(docs).collect()
    paths = write_typed(docs, "producer", "doc", {r["producer"]: r["schema"] for r in schemas}, f"{out_dir}/typed")
    rows = [(r["producer"], r["n_docs"], r["schema"], paths[r["producer"]]) for r in schemas]
    return spark.createDataFrame(rows, "producer string, n_docs bigint, schema string, path string")


def infer_and_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per producer: infer the schema, parse with it, write a typed table; one summary row each."""
    return infer_and_parse_to(_payloads(spark, sf_dir), fresh_path(spark, "payloads-typed"))


def arrival_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each producer's distinct payloads numbered by (received_at, payload_id), with the count of its
    payloads received at or before each one (equal times share it)."""
    p = _distinct_payloads(spark, sf_dir).select("payload_id", "producer", "received_at")
    numbered = running_count(p, ["received_at", "payload_id"], partition_by=["producer"], ties="distinct", out="seq")
    counted = running_count(numbered, ["received_at"], partition_by=["producer"], ties="shared", out="n_before_or_at")
    return counted.select("payload_id", "producer", "seq", "n_before_or_at")


# Reference SQL (DuckDB dialect, tables as views by name) stating what each job returns.

REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT payload_id, producer, batch_no, received_at, doc FROM payloads"

ARRIVAL_SEQUENCE_SQL = """
SELECT payload_id, producer,
       row_number() OVER (PARTITION BY producer ORDER BY received_at, payload_id) AS seq,
       count(*) OVER (PARTITION BY producer ORDER BY received_at) AS n_before_or_at
FROM (SELECT DISTINCT payload_id, producer, received_at FROM payloads)
"""
