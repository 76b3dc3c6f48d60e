"""Quality rules: counts on each document, and lines that too many documents of a host repeat.

The first half looks at a document alone: too few words, or too many words in
three-word windows that occur again in the text.

The second half looks across documents. Every line is normalised (lower case,
digits as 0, single spaces) and hashed. A line found in more than
``LINE_DOCUMENTS`` distinct documents of a host is furniture, such as a menu or a
notice, and is removed; a document that keeps less than ``LEAST_SHARE`` of its
words is depleted and rejected. Copies of one document must not turn its own
lines into furniture, so all near copies of a document count as one.

Lines are first counted by document; only those in enough documents are counted again
by class of near copies. Apart from the search for near copies, texts are read once
and not shuffled; the rest works on one small row per line.
Counting is partial before each shuffle and hot lines meet in a plain join, which
Spark splits where it is skewed.

Defined results: a NULL text has no words and fails, as does an empty one. A NULL
host is a host of its own. Repeated rows are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.near_copies import stored, text_classes, text_id
from sparkshape.llm.tokens import kept_schema
from sparkshape.session import send_package
from sparkshape.sources.files import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LINE_DOCUMENTS = 30
LEAST_SHARE = 0.3
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
DIGITS = re.compile(rb"[0-9]")


def words_in_repeated_windows(words: Sequence[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # three ids don't fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def line_key(line: bytes) -> int:
    """The hash of a normalised line."""
    plain = DIGITS.sub(b"0", b" ".join(line.lower().split()))
    return int.from_bytes(blake2b(plain, digest_size=8).digest(), "little", signed=True)


def text_facts(text: str | None) -> tuple:
    """The counts of one text, the hashes of its lines in order of size, and the words in each."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    in_line: dict[int, int] = {}
    for line in lines:
        key = line_key(line)
        in_line[key] = in_line.get(key, 0) + len(line.split())
    keys = sorted(in_line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeated_windows(words),
        keys,
        [in_line[k] for k in keys],
    )


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def document_facts(df: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, the counts of each whole text, and its distinct lines by hash."""
    send_package(df.sparkSession)
    source = df.select(*keep, F.col(text).alias("__text"))
    names = [*COUNTS, "line_keys", "line_words"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            facts = pd.DataFrame([text_facts(t) for t in batch.pop("__text")], columns=names, index=batch.index)
            yield batch.join(facts)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return source.mapInPandas(count, f"{kept_schema(df, keep)}, {counts}, line_keys array<long>, line_words array<long>")


def base_failed() -> Column:
    """Whether the counts alone reject a document."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def frequent_lines(facts: DataFrame, host: str, documents: DataFrame, text: str = "text", most: int = LINE_DOCUMENTS) -> DataFrame:
    """Hosts and line hashes found in more than ``most`` distinct documents of the host.

    ``facts`` has the ``__text_id`` of each row of ``documents``; near copies are one document.
    """
    lines = facts.select(host, "__text_id", F.explode("line_keys").alias("line_key"))
    repeated = stored(lines.groupBy(host, "line_key").count().where(F.col("count") > most).drop("count"), "lines")
    if repeated.isEmpty():
        return repeated
    same = F.col(host).eqNullSafe(F.col("__other")) & (F.col("line_key") == F.col("__key"))
    found = lines.join(repeated.toDF("__other", "__key"), same, "left_semi").distinct()
    classes = text_classes(documents, text)
    counted = found.join(classes, F.col("__text_id") == F.col("id")).select(host, "line_key", "class").distinct()
    return counted.groupBy(host, "line_key").count().where(F.col("count") > most).select(host, "line_key")


def judge(facts: DataFrame, row: str, host: str, documents: DataFrame, text: str = "text") -> DataFrame:
    """For each row of ``facts`` with frequent lines: their hashes, and how many words they hold.

    ``row`` identifies rows. ``facts`` is read several times, so it should be a stored table.
    """
    frequent = frequent_lines(facts, host, documents, text).withColumnRenamed(host, "__host")
    lines = facts.select(row, host, F.explode(F.arrays_zip("line_keys", "line_words")).alias("line"))
    lines = lines.select(row, host, F.col("line.line_keys").alias("key"), F.col("line.line_words").alias("words"))
    found = lines.join(frequent, F.col(host).eqNullSafe(F.col("__host")) & (F.col("key") == F.col("line_key")))
    return found.groupBy(row).agg(F.collect_list("key").alias("removed_lines"), F.sum("words").alias("removed_words"))


def apply_rules(df: DataFrame, keep: Sequence[str], host: str = "source", text: str = "text") -> DataFrame:
    """Judge every document: its counts, ``base_failed``, ``removed_lines``, ``removed_words`` and ``kept``."""
    numbered = df.withColumns({"__host": F.col(host), "__row": F.monotonically_increasing_id(), "__text_id": text_id(F.col(text))})
    facts = stored(document_facts(numbered, [*keep, "__host", "__row", "__text_id"], text), "facts")
    judged = facts.drop("line_keys", "line_words", "__text_id").join(
        judge(facts.withColumnRenamed("__host", "host"), "__row", "host", df, text), "__row", "left"
    )
    removed = F.coalesce("removed_words", F.lit(0))
    depleted = F.col("n_words") - removed < LEAST_SHARE * F.col("n_words")
    return judged.select(
        *keep, *COUNTS, base_failed().alias("base_failed"), (~base_failed() & ~depleted).alias("kept"),
        removed.alias("removed_words"), "removed_lines",
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, its source taken as its host."""
    return apply_rules(read_table(spark, tables_dir, "documents"), ["doc_id"]).drop("removed_lines")


def without_lines(text: str | None, keys: Sequence[int]) -> str | None:
    """A text without the lines of these hashes."""
    gone = set(keys)
    return "\n".join(x for x in (text or "").split("\n") if not x.strip() or line_key(x.encode("utf-8", "replace")) not in gone)


def keep_by_rules(documents: DataFrame) -> DataFrame:
    """Documents that pass, with their columns and without the lines that too many others repeat."""
    send_package(documents.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, keys: pd.Series) -> pd.Series:
        return pd.Series([t if k is None else without_lines(t, k) for t, k in zip(texts, keys)])

    numbered = stored(documents.withColumn("__number", F.monotonically_increasing_id()), "numbered")
    verdicts = apply_rules(numbered, ["__number"]).where("kept").select("__number", "removed_lines")
    kept = numbered.join(verdicts, "__number")
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(clean("text", "removed_lines"))
    changed = kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(documents.columns)
