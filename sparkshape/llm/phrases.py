"""Collocations: phrases whose words occur together far more often than by chance.

Texts become long sequences of word numbers, one for each task and group (a language, say),
cut into shards. Three passes over the shards lead to the exact counts:

1. words are counted, and only frequent ones can be part of a frequent phrase; these get numbers;
2. pairs of frequent words are counted;
3. each shard is cut wherever a pair is rare. An FM-index over what is left then lists its
   phrases: an interval of rows is extended by one word to the right, to the left, and so on
   in turn, up to ``MOST_WORDS``. The size of an interval is the phrase's count.

Words, pairs and phrases are counted in buckets that each fit into a task. A shard sends each
bucket one packed array, with 32-bit numbers for words, so little is written between the passes.

For each phrase the shard also says which word always comes before or after it, if there is
one. When all shards name the same word, a longer phrase is just as frequent, so the shorter
one is only a part of it and is left out.

The index is a pair of Burrows-Wheeler transforms, of the shard and of its reverse. Phrases
have few words, so rows are sorted by their first words only.

What a shard needs to know from the others (its frequent words, its frequent pairs) comes to
it by a join, so nothing that grows with the corpus is broadcast or collected.

Defined results: a NULL or empty text has no words. A NULL group is the group ``und``.
Repeated rows count each time.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.llm.near_copies import stored
from sparkshape.llm.words import list_array, runs, words_of
from sparkshape.session import send_package
from sparkshape.sources.files import read_table

LEAST_COUNT = 100
MOST_WORDS = 5
BEST = 2000
SHARD_WORDS = 1 << 21  # words that a task holds before it ends a shard
BUCKET_WORDS = 1 << 22  # words of the corpus for each bucket of pairs
SORTED_WORDS = 4  # an interval is extended from phrases of at most this many words
PIECE_ENDS = re.compile(rb"[.,;:!?\n-\r]+")
BREAK = 0  # the number that stands between pieces


class Shard:
    """The words of some texts as numbers, with a break after each piece."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]  # gets the number of a break
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        for words in words_of(PIECE_ENDS.sub(b" . ", text.lower()) + b" ."):
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            self.size += len(words)

    def row(self, group: str) -> pa.RecordBatch:
        ids = np.concatenate(self.parts)
        counts = np.bincount(ids, minlength=len(self.numbers))[1:]
        one = np.array([len(counts)])
        words = pa.array(list(self.numbers)[1:], pa.binary()).cast(pa.string())
        columns = [pa.array([group]), list_array(one, words), list_array(one, counts), pa.array([ids.tobytes()])]
        return pa.RecordBatch.from_arrays(columns, ["grp", "words", "counts", "ids"])


def make_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the texts in ``grp, text``; together, those being filled hold a bounded number of words."""
    open_shards: dict[str, Shard] = {}
    for batch in batches:
        for group, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            if text := text.as_py():
                open_shards.setdefault(group.as_py(), Shard()).add(text)
                if sum(s.size for s in open_shards.values()) >= SHARD_WORDS:
                    largest = max(open_shards, key=lambda g: open_shards[g].size)
                    yield open_shards.pop(largest).row(largest)
    for group, shard in open_shards.items():
        yield shard.row(group)


def dealt(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the items of each bucket together, and how many each bucket has."""
    return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)


def split_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of each shard by bucket, with their places and counts, from ``shard, grp, words, counts``."""
    for batch in batches:
        for shard, group, words, counts in zip(*batch.columns):
            hashes = np.fromiter(map(zlib.crc32, words.values.cast(pa.binary()).to_pylist()), np.int64, len(words))
            order, sizes = dealt(hashes % buckets, buckets)
            facts = np.stack([order, counts.values.to_numpy()[order]]).astype(np.int32)
            parts = [f.tobytes() for f in np.split(facts, np.cumsum(sizes)[:-1], axis=1)]
            columns = [pa.array(range(buckets)), pa.repeat(shard, buckets), pa.repeat(group, buckets)]
            columns += [list_array(sizes, words.values.take(pa.array(order))), pa.array(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "shard", "grp", "words", "facts"])


def common_words(table: pa.Table, least: int, buckets: int) -> pa.Table:
    """The words of one bucket with a total of at least ``least`` in their group, which get numbers from 1.

    Gives the places and numbers of these words for each shard, and one row without a shard
    for each group, with the words, their numbers and totals.
    """
    table = table.combine_chunks()
    groups = pc.unique(table["grp"])
    sizes = pc.list_value_length(table["words"]).to_numpy()
    words = pc.list_flatten(table["words"]).combine_chunks().dictionary_encode()
    keys = np.repeat(pc.index_in(table["grp"], groups).to_numpy(), sizes).astype(np.int64) << 32 | words.indices.to_numpy()
    place, n = np.concatenate([np.frombuffer(x.as_buffer(), np.int32).reshape(2, -1) for x in table["facts"]], axis=1)
    keys, which = np.unique(keys, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, which, n)
    common = total >= least
    numbers = np.where(common, (np.cumsum(common) - 1) * buckets + table["bucket"][0].as_py() + 1, 0)
    ends = np.cumsum(sizes)[:-1]
    found = [np.stack([p, m])[:, m > 0] for p, m in zip(np.split(place, ends), np.split(numbers[which], ends))]
    known = [f.astype(np.int32).tobytes() for f in found]
    keys, numbers, total = keys[common], numbers[common], total[common]
    sizes = np.bincount(keys >> 32, minlength=len(groups))
    columns = {
        "shard": pa.concat_arrays([table["shard"].combine_chunks(), pa.nulls(len(groups), pa.int64())]),
        "known": pa.array([*known, *[None] * len(groups)], pa.binary()),
        "grp": pa.concat_arrays([pa.nulls(len(known), pa.string()), groups.cast(pa.string())]),
    }
    sizes = np.append(np.zeros(len(known), np.int64), sizes)
    columns["words"] = list_array(sizes, words.dictionary.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string()))
    return pa.table(columns | {"numbers": list_array(sizes, numbers), "counts": list_array(sizes, total)})


def word_numbers(data: pa.Scalar, known: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """A shard's text, and for each of its word numbers the corpus-wide one, or 0 for a rare word.

    ``known`` holds the places and the corpus-wide numbers of the frequent words.
    """
    ids = np.frombuffer(data.as_buffer(), np.int32).astype(np.int64)
    numbers = np.zeros(ids.max() + 1, np.int64)
    for part in known.values:
        place, number = np.frombuffer(part.as_buffer(), np.int32).reshape(2, -1)
        numbers[place + 1] = number
    return ids, numbers


def bucket_of(words: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each column of word numbers."""
    mixed = np.zeros(words.shape[1], np.int64)
    for row in words:
        mixed = (mixed ^ row) * 0x9E3779B1 & 0xFFFFFFFFFFF
        mixed ^= mixed >> 15
    return mixed % buckets


def count_pairs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring frequent words of each shard and their counts, from ``shard, ids, known``.

    Returned as one value for each bucket: first words, second words and counts.
    """
    for batch in batches:
        for shard, data, known in zip(*batch.columns):
            ids, numbers = word_numbers(data, known)
            both = (numbers[ids[:-1]] > 0) & (numbers[ids[1:]] > 0)
            pairs, n = np.unique((ids[:-1] << 32 | ids[1:])[both], return_counts=True)
            found = np.stack([numbers[pairs >> 32], numbers[pairs & 0xFFFFFFFF], n]).astype(np.int32)
            found = found[:, np.lexsort((found[1], found[0]))]  # numbers in order compress well
            order, sizes = dealt(bucket_of(found[:2], buckets), buckets)
            parts = [f.tobytes() for f in np.split(found[:, order], np.cumsum(sizes)[:-1], axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(buckets)), pa.repeat(shard, buckets), pa.array(parts)], ["bucket", "shard", "pairs"])


def common_pairs(table: pa.Table, least: int) -> pa.Table:
    """The pairs of one bucket with a total of at least ``least``, for each shard that has them."""
    parts = [np.frombuffer(x.as_buffer(), np.int32).reshape(3, -1) for x in table["pairs"]]
    first, second, n = np.concatenate(parts, axis=1)
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))[: len(order)]
    total = np.add.reduceat(n[order], starts, dtype=np.int64) if len(starts) else n
    common = np.empty(len(order), bool)
    common[order] = np.repeat(total >= least, np.diff(np.append(starts, len(order))))
    ends = np.cumsum([p.shape[1] for p in parts])
    kept = [p[:2, c].tobytes() for p, c in zip(parts, np.split(common, ends[:-1]))]
    return pa.table({"shard": table["shard"], "pairs": pa.array(kept, pa.binary())})


def cut_text(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The words that stand in one of some pairs, with a break wherever neighbours are no such pair."""
    codes = ids[:-1] << 32 | ids[1:]
    pairs = np.sort(pairs)
    joined = np.append(pairs[np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)] == codes, False)
    ends = ~joined & np.append(False, joined[:-1])
    places = np.flatnonzero(joined | ends)
    text = np.zeros(len(places) + int(ends.sum()), np.int64)
    text[np.arange(len(places)) + np.cumsum(ends[places]) - ends[places]] = ids[places]
    return text


class Transform:
    """The Burrows-Wheeler transform of a text that ends with, or begins with, a break.

    Row by row, in the order of the words that follow: the word before, and the row that
    begins one word earlier.
    """

    def __init__(self, text: np.ndarray):
        # Word numbers and rows fit into 32 bits, and a worker holds two transforms of a shard.
        text = text.astype(np.int32)
        keys, ahead = [], text
        for i in range(1, SORTED_WORDS, 2):
            after = np.where(ahead == BREAK, np.int32(BREAK), np.roll(text, -i))
            keys.append(ahead.astype(np.int64) << 32 | after)
            ahead = np.where(after == BREAK, np.int32(BREAK), np.roll(text, -i - 1))
        order = np.lexsort(keys[::-1]).astype(np.int32)
        del keys, ahead, after
        row = np.empty(len(text), np.int32)
        row[order] = np.arange(len(text), dtype=np.int32)
        self.before = np.roll(text, 1)[order]
        self.earlier = np.roll(row, 1)[order]
        self.run = np.cumsum(np.append(False, self.before[1:] != self.before[:-1]), dtype=np.int32)

    def only_word(self, low: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The one word that stands before all rows of each interval, or a break if there are several."""
        return np.where(self.run[low] == self.run[low + size - 1], self.before[low], BREAK)

    def extend(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend intervals by each word before them.

        For each new interval: the old one, the word, its first row, its size, and how many
        rows of the old one have a smaller word, which is its place in the other direction.
        """
        rows = runs(low, size)
        owner = np.repeat(np.arange(len(low)), size)
        keys = owner << 32 | self.before[rows]
        del owner
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        first = np.minimum.reduceat(self.earlier[rows[order]], starts).astype(np.int64)
        old, word = keys[starts] >> 32, keys[starts] & 0xFFFFFFFF
        smaller = starts - (np.cumsum(size) - size)[old]
        real = word != BREAK
        return tuple(x[real] for x in (old, word, first, np.diff(np.append(starts, len(keys))), smaller))


def text_phrases(text: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of two to ``MOST_WORDS`` words in a text, length by length.

    Gives their words, their counts, and the one word always before and after each (or a break).
    """
    if not len(text):
        return
    left, right = Transform(text), Transform(text[::-1])
    counts = np.bincount(text)
    words = np.flatnonzero(counts[1:]) + 1
    phrase, size = [words], counts[words]
    low = [(np.cumsum(counts) - counts)[words]] * 2  # in the left and in the right transform
    for length in range(2, MOST_WORDS + 1):
        to_left = length % 2
        old, word, first, size, smaller = (left if to_left else right).extend(low[0 if to_left else 1], size)
        if not len(old):
            return
        phrase = [p[old] for p in phrase]
        phrase = [word, *phrase] if to_left else [*phrase, word]
        low = [first, low[1][old] + smaller] if to_left else [low[0][old] + smaller, first]
        if length < MOST_WORDS:
            yield phrase, size, left.only_word(low[0], size), right.only_word(low[1], size)
        else:
            yield phrase, size, np.full(len(size), BREAK), np.full(len(size), BREAK)


def list_phrases(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """All phrases of frequent pairs in each shard, from ``ids, known, pairs``.

    Returned by bucket and length, as one array: the words, the count, the word always before and after.
    """
    for batch in batches:
        for data, known, parts in zip(*batch.columns):
            ids, numbers = word_numbers(data, known)
            pairs = np.concatenate([np.frombuffer(x.as_buffer(), np.int32).reshape(2, -1) for x in parts.values], axis=1)
            order = np.argsort(numbers)
            first, second = order[np.searchsorted(numbers, pairs, sorter=order)]
            text = cut_text(ids, first << 32 | second)
            numbers = numbers.astype(np.int32)
            del ids, pairs, order, first, second
            for phrase, n, before, after in text_phrases(text):
                found = np.stack([*[numbers[p] for p in phrase], n.astype(np.int32), numbers[before], numbers[after]])
                found = found[:, np.lexsort(found[: len(phrase)][::-1])]
                order, sizes = dealt(bucket_of(found[: len(phrase)], buckets), buckets)
                ends = np.cumsum(sizes)
                used = np.flatnonzero(sizes)
                packed = [found[:, order[ends[b] - sizes[b] : ends[b]]].tobytes() for b in used]
                columns = [pa.array(used), pa.array(np.full(len(used), len(phrase), np.int32)), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "size", "phrases"])


def common_phrases(table: pa.Table, least: int) -> pa.Table:
    """The phrases of one bucket and length with a total of at least ``least``.

    ``inside`` tells whether the same word stands before, or after, wherever the phrase occurs.
    """
    size = table["size"][0].as_py()
    found = np.concatenate([np.frombuffer(x.as_buffer(), np.int32).reshape(size + 3, -1) for x in table["phrases"]], axis=1)
    found = found[:, np.lexsort(found[:size][::-1])]
    starts = np.flatnonzero(np.append(True, (found[:size, 1:] != found[:size, :-1]).any(axis=0)))
    total = np.add.reduceat(found[size], starts, dtype=np.int64)
    lowest, highest = (f.reduceat(found[size + 1 :], starts, axis=1) for f in (np.minimum, np.maximum))
    inside = ((lowest == highest) & (lowest != BREAK)).any(axis=0)
    common = total >= least
    words = found[:size, starts[common]].T.ravel()
    numbers = list_array(np.full(int(common.sum()), size), words.astype(np.int64))
    return pa.table({"numbers": numbers, "a": total[common], "inside": inside[common]})


def scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut that scores lowest: ``a`` and the counts ``l`` and ``r`` of the two parts."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "grp", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )
    counted = cuts.join(parts.toDF("grp", "first", "l"), ["grp", "first"]).join(parts.toDF("grp", "rest", "r"), ["grp", "rest"])
    score = F.expr("(CAST(1000 AS DECIMAL(38,0)) * a * n) div (CAST(l AS DECIMAL(38,0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return counted.join(totals, "grp").groupBy("grp", "phrase", "a", "n").agg(lowest).select(
        "grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations(df: DataFrame, group: str, text: str = "text", least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each group: ``<group>, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts it is cut into, ``n`` all words.
    The score is ``1000 * a * n div (l * r)`` at the cut that gives least. Phrases occur at
    least ``least`` times and are no part of a longer one with the same count.
    """
    send_package(df.sparkSession)
    source = df.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), F.col(text).alias("text"))
    made = source.mapInArrow(make_shards, "grp string, words array<string>, counts array<long>, ids binary")
    shards = stored(made.withColumn("shard", F.monotonically_increasing_id()), "shards")

    totals = shards.select("grp", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n")).groupBy("grp").agg(F.sum("n").alias("n"))
    buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    words = shards.select("shard", "grp", "words", "counts").mapInArrow(
        lambda rows: split_words(rows, buckets), "bucket long, shard long, grp string, words array<string>, facts binary"
    )
    numbered = words.groupBy("bucket").applyInArrow(
        lambda rows: common_words(rows, least, buckets),
        "shard long, known binary, grp string, words array<string>, numbers array<long>, counts array<long>",
    )
    numbered = stored(numbered, "words")
    frequent = numbered.where("shard IS NULL").select("grp", F.explode(F.arrays_zip("words", "numbers", "counts")).alias("w"))
    frequent = frequent.select("grp", F.col("w.words").alias("word"), F.col("w.numbers").alias("number"), F.col("w.counts").alias("n"))
    known = numbered.where(F.octet_length("known") > 0).groupBy("shard").agg(F.collect_list("known").alias("known"))

    pairs = shards.select("shard", "ids").join(known, "shard").select("shard", "ids", "known")
    pairs = pairs.mapInArrow(lambda rows: count_pairs(rows, buckets), "bucket long, shard long, pairs binary")
    common = pairs.groupBy("bucket").applyInArrow(lambda rows: common_pairs(rows, least), "shard long, pairs binary")
    common = common.where(F.octet_length("pairs") > 0).groupBy("shard").agg(F.collect_list("pairs").alias("pairs"))
    common = stored(common, "pairs")

    listed = shards.select("shard", "ids").join(known, "shard").join(common, "shard").select("ids", "known", "pairs")
    listed = listed.mapInArrow(lambda rows: list_phrases(rows, buckets), "bucket long, size int, phrases binary")
    phrases = listed.groupBy("bucket", "size").applyInArrow(
        lambda rows: common_phrases(rows, least), "numbers array<long>, a long, inside boolean"
    )
    phrases = stored(phrases.withColumn("id", F.monotonically_increasing_id()), "phrases")

    spelled = phrases.select("id", F.posexplode("numbers").alias("place", "number")).join(frequent, "number")
    spelled = spelled.groupBy("id", "grp").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.select("id", "grp", F.array_join("words.word", " ").alias("phrase"))
    phrases = stored(phrases.select("id", F.size("numbers").alias("size"), "a", "inside").join(spelled, "id"), "phrases")
    parts = frequent.select("grp", "word", "n").union(phrases.select("grp", "phrase", "a"))
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(phrases.where("not inside"), parts, totals).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select(F.col("grp").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"), "lang")
