"""Score texts by context-tree weighting over bytes.

The next byte is predicted bit by bit, so each of its eight bits is a choice at one
of 255 nodes. Every node is counted in contexts of all depths, from none to
``DEPTH`` preceding bytes, and each context gives a Krichevsky-Trofimov estimate.
The tree of contexts mixes them: a context weighs its own estimate against all
longer contexts below it by how well each explains the training texts.

The work is dealt so that nothing has to fit into one place:

1. Texts are dealt into parts of about ``PART_BYTES``. Each part reports its
   distinct byte groups (a context and the byte after it) and words, with counts.
2. Counts are added up for all parts. Groups that share their last two context
   bytes form a subtree, and bundles of subtrees are weighted side by side. The top of the tree, at most
   256 x 255 nodes, is put together on the driver.
3. Each part gets the probabilities of just the groups and words that it holds,
   and scores its texts.

A text is closed by a zero byte, which also stands before its start. Contexts never
seen in training leave the prediction to the longest one that was seen. Defined
results: a NULL text counts as empty; without training texts every bit has
probability one half.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.sampling import fold
from sparkshape.session import fresh_path, send_package
from sparkshape.sources.files import read_table

DEPTH = 5
PART_BYTES = 16_000_000
CHUNK_BYTES = 2_000_000  # bytes of text whose groups are counted together
SCORED_BYTES = 500_000  # bytes of text scored together, beside the scores of all groups of a part
CHUNK_TEXTS = 60_000  # and how many texts at most, so that a text's number fits beside a group
BUNDLE_GROUPS = 100_000  # byte groups, on average, whose subtrees are weighted by one call
PARTS_A_ROW = 1000
SMOOTHING = 0.1  # added to the count of each word
END = b""  # stands for the end of a text among its words
LN2, LN10 = np.log(2), np.log(10)


def byte_groups(data: bytes) -> np.ndarray:
    """For every byte and the closing one: the bytes before it, nearest first, and itself, as one number."""
    codes = np.frombuffer(bytes(DEPTH) + data + b"\0", np.uint8).astype(np.uint64)
    size = len(data) + 1
    groups = codes[DEPTH:].copy()
    for back in range(DEPTH, 0, -1):
        groups |= codes[DEPTH - back : DEPTH - back + size] << np.uint64(8 * (DEPTH - back + 1))
    return groups


def chunks(texts: list[bytes], most: int) -> Iterator[list[int]]:
    """Positions of neighbouring texts that have about ``most`` bytes together."""
    chunk, size = [], 0
    for i, data in enumerate(texts):
        chunk.append(i)
        size += len(data)
        if size >= most or len(chunk) == CHUNK_TEXTS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def part_counts(texts: list[bytes], training: list[bool]) -> tuple[np.ndarray, np.ndarray, Counter]:
    """The distinct byte groups and words of some texts, counted in those for training only."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words: Counter = Counter()
    for chosen in (True, False):
        own = [t for t, y in zip(texts, training) if bool(y) == chosen]
        for chunk in chunks(own, CHUNK_BYTES):
            found, times = np.unique(np.concatenate([byte_groups(own[i]) for i in chunk]), return_counts=True)
            times = times if chosen else np.zeros_like(times)
            keys, counts = summed(np.concatenate([keys, found]), np.concatenate([counts, times]))
        if chosen:
            for data in own:
                words.update(data.lower().split())
                words[END] += 1
        else:
            for word in set().union([END], *(data.lower().split() for data in own)) - words.keys():
                words[word] = 0
    return keys, counts, words


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series above 7."""
    y = x + 7
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def estimate(counts: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence with these numbers of zeros and ones (Krichevsky-Trofimov)."""
    zeros, ones = counts[..., 0], counts[..., 1]
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weighted(counts: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of nodes mixed with that of the contexts below, and the share of their own estimate."""
    own = estimate(counts)
    mixed = np.logaddexp(own, below) - LN2
    return mixed, np.exp(own - LN2 - mixed)


class Prediction:
    """What contexts so far say about a one: mass spent on estimates, mass left, and the estimate to end with."""

    def __init__(self, spent: np.ndarray, left: np.ndarray, final: np.ndarray):
        self.spent, self.left, self.final = spent, left, final

    def at(self, index) -> Prediction:
        return Prediction(self.spent[index], self.left[index], self.final[index])

    def deeper(self, counts: np.ndarray, share: np.ndarray) -> Prediction:
        """Add one longer context; those without counts change nothing."""
        total = counts.sum(axis=-1)
        one = (counts[..., 1] + 0.5) / (total + 1)
        seen = total > 0
        return Prediction(
            np.where(seen, self.spent + self.left * share * one, self.spent),
            np.where(seen, self.left * (1 - share), self.left),
            np.where(seen, self.spent + self.left * one, self.final),
        )


class Subtree:
    """The nodes of some byte groups at each depth, from ``DEPTH`` up to 2 preceding bytes."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray):
        groups = groups.astype(np.int64)
        level = np.arange(8)
        byte = groups[:, None] & 255
        node = 1 << level | byte >> 8 - level
        self.bits = byte >> 7 - level & 1
        keys, self.leaf = np.unique((groups[:, None] >> 8 << 8) | node, return_inverse=True)
        self.leaf = self.leaf.reshape(node.shape)
        flat = np.bincount((self.leaf * 2 + self.bits).ravel(), np.repeat(counts, 8), 2 * len(keys))
        self.levels = [(keys, flat.reshape(-1, 2), None)]
        for _ in range(DEPTH - 2):
            below, numbers, _ = self.levels[-1]
            keys, above = np.unique((below >> 16 << 8) | below & 255, return_inverse=True)
            added = np.stack([np.bincount(above, numbers[:, bit], len(keys)) for bit in (0, 1)], axis=1)
            self.levels.append((keys, added, above))
        self.log_weights, self.shares = estimate(self.levels[0][1]), [np.ones(len(self.levels[0][0]))]
        for keys, numbers, above in self.levels[1:]:
            self.log_weights, share = weighted(numbers, np.bincount(above, self.log_weights, len(keys)))
            self.shares.append(share)

    def score(self, top: Prediction) -> np.ndarray:
        """Log10 probability of the last byte of each group; ``top`` is indexed by last byte and node."""
        keys = self.levels[-1][0]
        now = top.at((keys >> 16, keys & 255))
        for i in range(len(self.levels) - 1, -1, -1):
            now = now.deeper(self.levels[i][1], self.shares[i])
            if i:
                now = now.at(self.levels[i][2])
        one = now.final[self.leaf]
        return np.log(np.where(self.bits == 1, one, 1 - one)).sum(axis=1) / LN10


def tree_top(nodes: pd.DataFrame) -> Prediction:
    """Depths 0 and 1 of the tree from sums over the subtrees: ``last``, ``node``, ``zeros``, ``ones``, ``weight``."""
    counts, below = np.zeros((256, 256, 2)), np.zeros((256, 256))
    at = nodes["last"].to_numpy(), nodes["node"].to_numpy()
    counts[at] = nodes[["zeros", "ones"]].to_numpy()
    below[at] = nodes["weight"].to_numpy()
    mixed, share = weighted(counts, below)
    all_counts = counts.sum(axis=0)
    _, all_share = weighted(all_counts, mixed.sum(axis=0))
    start = Prediction(np.zeros(256), np.ones(256), np.full(256, 0.5)).deeper(all_counts, all_share)
    return Prediction(*(np.tile(x, (256, 1)) for x in (start.spent, start.left, start.final))).deeper(counts, share)


def group_scores(counted: DataFrame) -> DataFrame:
    """``byte_group`` and its log10 probability as ``value``, from counts ``n`` of all byte groups.

    ``counted`` is read several times, so it should be a stored table.
    """
    bundles = -(-counted.count() // BUNDLE_GROUPS) or 1
    last_two = F.shiftright("byte_group", 8 * (DEPTH - 1))
    dealt = counted.withColumn("bundle", F.pmod(F.xxhash64(last_two), F.lit(bundles)))

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Subtree(rows["byte_group"].to_numpy(), rows["n"].to_numpy())
        keys, numbers, _ = tree.levels[-1]
        return pd.DataFrame(
            {"last": keys >> 16, "node": keys & 255, "zeros": numbers[:, 0], "ones": numbers[:, 1], "weight": tree.log_weights}
        )

    nodes = dealt.groupBy("bundle").applyInPandas(weigh, "last long, node long, zeros double, ones double, weight double")
    sums = nodes.groupBy("last", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weight")])
    top = tree_top(sums.toPandas())  # at most 256 x 255 rows

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Subtree(rows["byte_group"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame({"byte_group": rows["byte_group"], "value": tree.score(top)})

    return dealt.groupBy("bundle").applyInPandas(score, "byte_group long, value double")


def holders(counted: DataFrame, key: str, name: str) -> DataFrame:
    """The counts of each key with the parts that hold it, in rows of at most ``PARTS_A_ROW`` parts."""
    path = fresh_path(counted.sparkSession, name)
    rows = counted.where(F.col(key).isNotNull()).groupBy(key, F.floor(F.col("part") / PARTS_A_ROW).alias("row"))
    rows.agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")).drop("row").write.parquet(path, compression="zstd")
    return counted.sparkSession.read.parquet(path)


def packed(texts: DataFrame) -> DataFrame:
    """The same rows with compressed texts: they are shuffled twice."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            small = pa.array([zlib.compress(t or b"", 1) for t in batch.column(at).to_pylist()], pa.binary())
            yield batch.set_column(at, "text", small)

    return texts.mapInArrow(pack, texts.schema)


def score_texts(df: DataFrame, key: str, training: str, text: str = "text") -> DataFrame:
    """Score every text by a model of those where the column ``training`` is true.

    Returns ``key``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``. The base is a smoothed count of lower-case words,
    the score that of the context tree; both are log10 probabilities.
    """
    spark = df.sparkSession
    send_package(spark)
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    texts = df.select(
        F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"), F.col(key).alias("key"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"), F.col(text).cast("binary").alias("text"),
    )
    texts = packed(texts)

    def count(rows: pa.Table) -> pa.Table:
        data = [zlib.decompress(t) for t in rows["text"].to_pylist()]
        groups, counts, words = part_counts(data, rows["training"].to_pylist())
        return pa.table({
            "part": np.full(len(groups) + len(words), rows["part"][0].as_py(), np.int64),
            "byte_group": pa.concat_arrays([pa.array(groups.astype(np.int64)), pa.nulls(len(words), pa.int64())]),
            "word": pa.concat_arrays([pa.nulls(len(groups), pa.binary()), pa.array(list(words), pa.binary())]),
            "n": np.concatenate([counts, np.fromiter(words.values(), np.int64, len(words))]),
        })

    path = fresh_path(spark, "part-counts")
    texts.groupBy("part").applyInArrow(count, "part long, byte_group long, word binary, n long").write.parquet(path, compression="zstd")
    counted = spark.read.parquet(path)
    by_group = holders(counted, "byte_group", "group-counts")
    totals = fresh_path(spark, "group-totals")
    by_group.groupBy("byte_group").agg(F.sum("n").alias("n")).write.parquet(totals)
    scores = fresh_path(spark, "group-scores")
    group_scores(spark.read.parquet(totals)).write.parquet(scores)
    by_word = holders(counted, "word", "word-counts")
    word_counts = by_word.groupBy("word").agg(F.sum("n").cast("double").alias("value"))
    total, distinct = word_counts.agg(F.sum("value"), F.count_if(F.col("value") > 0)).first()
    total, distinct = total or 0.0, distinct or 0

    groups = by_group.join(spark.read.parquet(scores), "byte_group").select(
        F.explode("parts").alias("part"), "byte_group", F.lit(None).cast("binary").alias("word"), "value"
    )
    words = by_word.join(word_counts, "word").select(
        F.explode("parts").alias("part"), F.lit(None).cast("long").alias("byte_group"), "word", "value"
    )

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        words = known.select(["word", "value"]).filter(pc.is_valid(known["word"])).combine_chunks()
        vocabulary, times = words["word"], words["value"].to_numpy()
        log_shares = np.log10((times + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        groups = known.select(["byte_group", "value"]).filter(pc.is_valid(known["byte_group"]))
        keys, values = groups["byte_group"].to_numpy().astype(np.uint64), groups["value"].to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        del groups, order
        data = [zlib.decompress(t) for t in rows["text"].to_pylist()]
        scores, base = np.zeros(len(data)), np.zeros(len(data))
        n_tokens, n_known = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        for chunk in chunks(data, SCORED_BYTES):
            # One sort of byte groups, each with the number of its text below it, serves all texts of a chunk.
            marked = np.concatenate([byte_groups(data[i]) << np.uint64(16) | np.uint64(n) for n, i in enumerate(chunk)])
            marked.sort()
            found = marked >> np.uint64(16)
            starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            each = np.repeat(values[np.searchsorted(keys, found[starts])], np.diff(np.append(starts, len(found))))
            scores[chunk] = np.bincount((marked & np.uint64(0xFFFF)).astype(np.int64), each)
            tokens = [[*data[i].lower().split(), END] for i in chunk]
            n_tokens[chunk] = lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            at = pc.index_in(pa.array(itertools.chain.from_iterable(tokens), vocabulary.type), vocabulary).to_numpy()
            of = np.repeat(np.arange(len(chunk)), lengths)
            base[chunk] = np.bincount(of, log_shares[at])
            n_known[chunk] = np.bincount(of, times[at] > 0)
        return pa.table({
            "key": rows["key"], "training": rows["training"], "n_tokens": n_tokens, "n_known": n_known,
            "train_tokens": np.full(len(data), int(total)), "base_score": base, "score": scores,
        })

    kind = df.schema[key].dataType.simpleString()
    scored = texts.groupBy("part").cogroup(groups.unionByName(words).groupBy("part")).applyInArrow(
        score, f"key {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnsRenamed({"key": key, "training": training})


FOLDS, HELD_OUT_FOLD = 10, 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    learns = documents.withColumn("learns", fold(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    scored = score_texts(learns, "doc_id", "learns")
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), *scored.columns[2:])
