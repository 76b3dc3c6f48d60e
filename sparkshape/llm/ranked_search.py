"""Ranked lexical search over a length-stratified index.

A document scores, for each term of a query, ``w * (10**9 * tf div (1000 * tf + 20 * m))``:
``tf`` counts the term in the document, ``m`` grows with the document's length (50 for the
shortest, 100 for the average), and ``w`` is larger for rarer terms.

All documents with the same ``m`` form a stratum. It lists, term by term, its documents in
falling order of ``tf``. What a term adds depends on ``m`` and ``tf`` alone, so within a
stratum it is calculated once for each ``tf``, and the first ``tf`` of every term bounds what
any document of the stratum can score. Strata are visited from the highest bound down, and a
query passes over those that can't reach its best results any more.

Strata are sorted into place by a range partitioning over ``m`` and a hash, so that a very
common length spreads over many tasks; a row of the index holds at most ``PART_DOCUMENTS``
documents. Queries are taken in blocks. Each task returns its best documents for each query,
and only these are shuffled.

Defined results: a NULL text has no terms, and documents without terms are never found.
Repeated documents are found one by one, and repeated queries are answered one by one.
Among equal scores the smaller key comes first, and a NULL key last. A query without
terms, or whose terms are in no document, has no results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.llm.near_copies import stored
from sparkshape.llm.words import list_array, offsets_of, packed, runs, unpacked, words_of
from sparkshape.session import send_package
from sparkshape.sources.files import read_table

BEST = 50
PART_DOCUMENTS = 512
SLICE_POSTINGS = 200_000  # postings sorted or searched at once
BATCH_BYTES = 16 << 20  # what tasks pass to Python at once; rows of the index are large
BLOCK_QUERIES = 500
BLOCK_TERMS = 50_000
NO_KEY = 2**63 - 1  # stands for a NULL key while ranking, so that it comes last
# Letters, digits and everything beyond ASCII belong to terms; capitals A-Z become small.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a whole text."""
    counts: Counter = Counter()
    for words in words_of((text or b"").translate(TERM_BYTES)):
        counts.update(words)
    return counts


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, n, terms, counts`` of documents (``key``, ``text``) that have a term.

    Terms are joined by spaces, which none of them holds.
    """

    def table() -> pa.RecordBatch:
        terms = pa.array([b" ".join(c) for c in found], pa.binary()).cast(pa.string())
        counts = packed(np.array([len(c) for c in found]), np.fromiter((n for c in found for n in c.values()), np.int32))
        columns = [pa.array(keys, pa.int64()), pa.array([c.total() for c in found], pa.int64()), terms, counts]
        return pa.RecordBatch.from_arrays(columns, ["key", "n", "terms", "counts"])

    for batch in batches:
        found, keys, size = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            if counts := term_counts(text.as_py()):
                found.append(counts)
                keys.append(key.as_py())
                size += len(counts)
            if size > SLICE_POSTINGS:
                yield table()
                found, keys, size = [], [], 0
        if found:
            yield table()


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with about ``SLICE_POSTINGS`` numbers in a packed column, or one row with more."""
    sizes = unpacked(batch.column(column), np.int32)[0]
    turns = (np.cumsum(sizes) - sizes) // SLICE_POSTINGS
    cuts = [0, *(np.flatnonzero(np.diff(turns)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_terms(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many terms each value joins, and all terms."""
    terms = pc.split_pattern(column, " ")
    return pc.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64), terms.flatten()


def build_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the index from ``m, key, terms, counts`` sorted by ``m``.

    Each row holds documents of one stratum: their keys, its terms, how many postings each
    term has, and for every posting its ``tf`` and the document's place among the keys.
    """
    for batch in (part for whole in batches for part in slices(whole, 3)):
        m = batch.column(0).to_numpy()
        row = np.arange(len(m))
        first = np.maximum.accumulate(np.where(np.append(True, m[1:] != m[:-1]), row, 0))
        opens = (row - first) % PART_DOCUMENTS == 0
        part = np.cumsum(opens) - 1
        coded = split_terms(batch.column(2))[1].dictionary_encode()
        sizes, tf = unpacked(batch.column(3), np.int32)
        document = np.repeat(row, sizes)
        entry = part[document] * np.int64(len(coded.dictionary)) + coded.indices.to_numpy()
        order = np.lexsort((-tf, entry))
        entry, document = entry[order], document[order]
        starts = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
        terms = np.bincount(entry[starts] // len(coded.dictionary))
        names = coded.dictionary.take(pa.array(entry[starts] % len(coded.dictionary)))
        postings = np.bincount(part[document])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(m[opens]),
                packed(np.bincount(part), batch.column(1).fill_null(NO_KEY).to_numpy()),
                pc.binary_join(list_array(terms, names), " "),
                packed(terms, np.diff(np.append(starts, len(entry))).astype(np.int32)),
                packed(postings, tf[order]),
                packed(postings, (document - np.flatnonzero(opens)[part[document]]).astype(np.int32)),
            ],
            ["m", "keys", "terms", "sizes", "tfs", "places"],
        )


@dataclass
class SearchIndex:
    """A stored index: its strata, how many documents have terms, and how many terms they have in all."""

    strata: DataFrame
    documents: int
    terms: int


def build_index(df: DataFrame, key: str = "doc_id", text: str = "text") -> SearchIndex:
    """Index every row of ``df`` by an integer ``key``."""
    send_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    source = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    counted = stored(source.mapInArrow(count_terms, "key long, n long, terms string, counts binary"), "terms")
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Decimals, as the product can pass 64 bits.
    m = F.expr(f"50 + (CAST(50 AS DECIMAL(38,0)) * n * {documents}) div {max(terms, 1)}")
    placed = counted.select(m.alias("m"), "key", "terms", "counts")
    strata = placed.repartitionByRange("m", F.xxhash64("key")).sortWithinPartitions("m")
    schema = "m long, keys binary, terms string, sizes binary, tfs binary, places binary"
    return SearchIndex(stored(strata.mapInArrow(build_strata, schema), "strata"), documents, terms)


class Block:
    """Some queries: their terms, the queries that hold each term, and the terms' weights."""

    def __init__(self, queries: list[set[bytes]]):
        self.size = len(queries)
        holders: dict[bytes, list[int]] = {}
        for number, terms in enumerate(queries):
            for term in terms:
                holders.setdefault(term, []).append(number)
        self.terms = pa.array(sorted(holders), pa.binary()).cast(pa.string())
        held = [holders[t] for t in sorted(holders)]
        self.sizes = np.array([len(h) for h in held], np.int64)
        self.starts = offsets_of(self.sizes)[:-1]
        self.queries = np.array([q for h in held for q in h], np.int64)
        self.weights = np.zeros(len(held), np.int64)

    def weigh(self, index: SearchIndex) -> None:
        """Count the documents that hold each term, and set its weight."""
        terms = self.terms

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(terms), np.int64)
            for batch in batches:
                found = pc.index_in(split_terms(batch.column(0))[1], value_set=terms).fill_null(-1).to_numpy()
                sizes = unpacked(batch.column(1), np.int32)[1]
                total += np.bincount(found[found >= 0], sizes[found >= 0], len(terms)).astype(np.int64)
            used = total.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

        rows = index.strata.select("terms", "sizes").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
        for term, n in rows:
            self.weights[term] = math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1)))


def impacts(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class Ranking:
    """The best documents of each query so far."""

    def __init__(self, queries: int, best: int):
        self.best = best
        self.least = np.ones(queries, np.int64)  # a document must score this to matter
        self.found = [np.zeros((3, 0), np.int64)]
        self.waiting = 0

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        self.found.append(np.stack([query, score, key]))
        self.waiting += len(query)
        if self.waiting > self.best * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep the best of each query only, and return them."""
        query, score, key = rows = np.concatenate(self.found, axis=1)
        rows = rows[:, np.lexsort((key, -score, query))]
        starts = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - starts[rows[0]]
        last = rank == self.best - 1
        self.least[rows[0, last]] = rows[1, last]
        self.found, self.waiting = [rows[:, rank < self.best]], 0
        return self.found[0]


def visit(batch: pa.RecordBatch, block: Block, ranking: Ranking) -> None:
    """Rank the documents in some rows of the index, those with the highest bounds first."""
    m = batch.column(0).to_numpy()
    key_sizes, keys = unpacked(batch.column(1), np.int64)
    key_starts = offsets_of(key_sizes)
    entry_sizes, terms = split_terms(batch.column(2))
    sizes, tfs, places = (unpacked(batch.column(i), np.int32)[1].astype(np.int64) for i in (3, 4, 5))
    term = pc.index_in(terms, value_set=block.terms).fill_null(-1).to_numpy()
    wanted = np.flatnonzero((term >= 0) & (block.weights[term] > 0))
    term, starts, sizes = term[wanted], offsets_of(sizes)[:-1][wanted], sizes[wanted]
    part = np.repeat(np.arange(len(m)), entry_sizes)[wanted]
    # One pair for each wanted term of a row and each query that holds it.
    entry = np.repeat(np.arange(len(term)), block.sizes[term])
    query = block.queries[runs(block.starts[term], block.sizes[term])]
    highest = (impacts(tfs[starts], m[part]) * block.weights[term])[entry]
    bounds = np.bincount(part[entry] * block.size + query, highest, len(m) * block.size).reshape(len(m), block.size)
    pair_starts = np.searchsorted(part[entry], np.arange(len(m) + 1))
    for p in np.argsort(-bounds.max(axis=1), kind="stable").tolist():
        open_queries = bounds[p] >= ranking.least
        if not open_queries.any():
            continue
        pairs = slice(pair_starts[p], pair_starts[p + 1])
        here, asked = entry[pairs], query[pairs]
        here, asked = here[open_queries[asked]], asked[open_queries[asked]]
        low, high = here[0], here[-1] + 1
        postings = runs(starts[low:high], sizes[low:high])
        tf, place = tfs[postings], places[postings]
        change = np.flatnonzero(np.append(True, tf[1:] != tf[:-1]))
        gain = np.repeat(impacts(tf[change], m[p]), np.diff(np.append(change, len(tf))))
        each = runs(offsets_of(sizes[low:high])[here - low], sizes[here])
        weight = np.repeat(block.weights[term[here]], sizes[here])
        number = np.cumsum(open_queries) - 1
        cell = np.repeat(number[asked] * key_sizes[p], sizes[here]) + place[each]
        # Sums stay far below 2**53, so they are exact.
        scores = np.bincount(cell, gain[each] * weight, (number[-1] + 1) * key_sizes[p]).astype(np.int64)
        names = np.flatnonzero(open_queries)
        good = np.flatnonzero(scores >= np.repeat(ranking.least[names], key_sizes[p]))
        ranking.add(names[good // key_sizes[p]], scores[good], keys[key_starts[p] + good % key_sizes[p]])


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Keys and terms of the queries, a bounded number at a time."""
    keys, terms, size = [], [], 0
    for row in queries.select(key, text).toLocalIterator():
        keys.append(row[0])
        terms.append(set(term_counts((row[1] or "").encode("utf-8", "replace"))))
        size += len(terms[-1])
        if len(keys) == BLOCK_QUERIES or size >= BLOCK_TERMS:
            yield keys, terms
            keys, terms, size = [], [], 0
    if keys:
        yield keys, terms


def search(index: SearchIndex, queries: DataFrame, key: str, text: str = "text", best: int = BEST) -> DataFrame:
    """``key, rank, doc_id, score``: the ``best`` documents for each row of ``queries``."""
    spark = queries.sparkSession
    key_type = queries.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, rank int, doc_id long, score long"
    answers = spark.createDataFrame([], schema)
    for keys, terms in query_blocks(queries, key, text):
        block = Block(terms)
        if not len(block.terms):
            continue
        block.weigh(index)

        def rank(batches: Iterator[pa.RecordBatch], block: Block = block) -> Iterator[pa.RecordBatch]:
            ranking = Ranking(block.size, best)
            for batch in batches:
                for part in slices(batch, 4):
                    visit(part, block, ranking)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ranking.settle()], ["query", "score", "key"])

        found = index.strata.mapInArrow(rank, "query long, score long, key long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(keys)), f"query long, `{key}` {key_type}")
        doc_id = F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id")
        # Stored, so that plans don't grow with the number of blocks.
        answers = answers.union(stored(ranked.join(names, "query").select(key, "rank", doc_id, "score"), "answers"))
    return answers


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for the text of each item of ``benchmark``."""
    index = build_index(read_table(spark, tables_dir, "documents"))
    return search(index, read_table(spark, tables_dir, "benchmark"), "item_id")
