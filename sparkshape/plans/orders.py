"""Quantities ordered, read from order lines inside JSON documents.

Documents are parsed into VARIANT and taken apart by Spark expressions, so no
document reaches Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.functions.json import parse_document
from sparkshape.operators.dedupe import drop_copies
from sparkshape.session import allow_repeated_json_keys
from sparkshape.sources.files import read_table


def typed_member(value: Column, path: str, variant_type: str, sql_type: str) -> Column:
    """The member of a VARIANT at ``path`` if JSON wrote it as ``variant_type``; NULL otherwise, never converted."""
    member = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(member) == variant_type, F.try_variant_get(value, path, sql_type))


def order_lines(payloads: DataFrame) -> DataFrame:
    """``payload_id, producer, sku, qty``: the lines at ``order.lines`` with a text sku and an integer qty.

    An integer is written without fraction or exponent and fits into 64 bits. Other
    lines, and documents of another shape, are left out.
    """
    lines = F.try_variant_get(parse_document("doc"), "$.order.lines", "array<variant>")
    return (
        payloads.select("payload_id", "producer", F.explode(lines).alias("line"))
        .select(
            "payload_id",
            "producer",
            typed_member(F.col("line"), "$.sku", "STRING", "string").alias("sku"),
            typed_member(F.col("line"), "$.qty", "BIGINT", "bigint").alias("qty"),
        )
        .where("sku is not null and qty is not null")
    )


def line_totals(payloads: DataFrame) -> DataFrame:
    """``producer, sku, n_documents, n_lines, quantity`` over the order lines of distinct payloads.

    Lines are totalled by document first, where the removal of copies has put them, then by article.
    """
    allow_repeated_json_keys(payloads.sparkSession)
    distinct = drop_copies(payloads.select("payload_id", "producer", "doc"), ["payload_id"])
    by_document = order_lines(distinct).groupBy("payload_id", "producer", "sku").agg(
        F.count("*").alias("n"), F.sum(F.col("qty").cast("decimal(38,0)")).alias("quantity")
    )
    return by_document.groupBy("producer", "sku").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n_lines"), F.sum("quantity").alias("quantity")
    )


def order_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and article, the quantity in the order lines of all payloads."""
    return line_totals(read_table(spark, tables_dir, "payloads"))
