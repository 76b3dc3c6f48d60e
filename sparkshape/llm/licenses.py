"""Find licences by digests of canonical text.

A text is brought into a canonical form: lower case, every run of punctuation and
white space as one space, no copyright statements, one spelling where several are
equivalent. The form of the entire text, and of each of its paragraphs, is
digested and joined with the digests of known licences and notices, so only exact
wording counts, never a likeness.

Everything is Spark expressions. The known licences are a short list that comes
with the job, so their digests are broadcast and no text is shuffled. Defined
results: a NULL or empty text, or one of copyright statements alone, has no digest and
no licence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.license_texts import EQUAL_SPELLINGS, known_licenses
from sparkshape.sources.files import read_table

# A statement names a year or a sign, or begins with a name; "copyright notice" at a line start is part of a sentence.
YEAR = r"(?:19|20)\d\d"
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:"
    rf"(?i:copyright)[^\p{{L}}\p{{N}}\n©(]*(?:(?i:\(c\)|©|{YEAR}|[<\[{{(]y)|\p{{Lu}}[^\n]*(?:{YEAR}|(?i:all rights reserved))\W*$)"
    rf"|©|(?i:\(c\))\s*(?i:copyright|{YEAR}|[^\n]*{YEAR}\W*$)"
    r")[^\n]*$|^(?i:all rights reserved)\W*$"
)
PARAGRAPH_MARK = "\u2029"


def canonical_paragraphs(text: Column) -> Column:
    """The paragraphs of a text in canonical form, without empty ones.

    A paragraph ends at a line without letters and digits, or at a line end after a full stop.
    """
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "\n"))
    plain = F.regexp_replace(plain, r"\.[ \t\r]*\n|\n[^\p{L}\p{N}\n]*\n", PARAGRAPH_MARK)
    plain = F.regexp_replace(plain, rf"[^\p{{L}}\p{{N}}{PARAGRAPH_MARK}]+", " ")
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit(PARAGRAPH_MARK), F.lit(f" {PARAGRAPH_MARK} ")), F.lit(" "))
    for other, usual in EQUAL_SPELLINGS:
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {usual} "))
    trimmed = F.transform(F.split(plain, PARAGRAPH_MARK), lambda p: F.trim(F.regexp_replace(p, "  +", " ")))
    return F.filter(trimmed, lambda p: p != "")


def known_digests(spark: SparkSession, licenses: Sequence[tuple[str, str]]) -> DataFrame:
    """``license_id`` and ``digest`` of known texts; the same digest never twice."""
    known = spark.createDataFrame(list(licenses), "license_id string, text string")
    form = known.select("license_id", F.array_join(canonical_paragraphs(F.col("text")), " ").alias("form"))
    return form.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license_id").alias("license_id"))


def find_licenses(
    df: DataFrame, key: str, text: str = "text", licenses: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """For every row: ``key``, ``text_digest``, ``license_id`` and ``notices``.

    ``license_id`` is the licence whose words are the entire text; ``notices``
    lists those that entire paragraphs state. Repeated keys share their notices.
    ``licenses``: identifiers and texts to look for instead of ``known_licenses``.
    """
    paragraphs = df.select(F.col(key), canonical_paragraphs(F.col(text)).alias("paragraphs"))
    whole = F.when(F.size("paragraphs") > 0, F.sha2(F.array_join("paragraphs", " "), 256))
    digests = paragraphs.select(
        key,
        whole.alias("text_digest"),
        F.array_distinct(F.transform("paragraphs", lambda p: F.sha2(p, 256))).alias("digests"),
    )
    known = F.broadcast(known_digests(df.sparkSession, known_licenses() if licenses is None else licenses))
    parts = digests.select(key, "text_digest", F.explode_outer("digests").alias("digest")).join(known, "digest", "left")
    named = parts.groupBy(key, "text_digest").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
    entire = known.toDF("text_digest", "license_id")
    return named.join(entire, "text_digest", "left").select(key, "text_digest", "license_id", "notices")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document is or states."""
    return find_licenses(read_table(spark, tables_dir, "documents"), "doc_id")
