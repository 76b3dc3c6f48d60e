"""Near-duplicate documents by order MinHash.

A text is the sequence of its five-word groups, each labelled with how often it
has occurred before, so that repeats are elements of their own. A sketch takes
the ``SKETCH_GROUPS`` groups with the smallest hashes under one of ``SKETCHES``
hash functions and keeps them in the order of the text. Two texts that share a
sketch are candidates: they have the same groups in the same order, which makes
sketches follow edit similarity rather than mere overlap.

Candidates are verified by a banded alignment of their groups. The similarity is
aligned groups over all groups of both texts; the band is as wide as a pair of
similarity ``LEAST_SIMILARITY`` can possibly need, so it loses nothing.

Equal texts are one text from the start. Texts that share a sketch form a group, and every
two texts of a group are either compared or already linked. First the text with the most
neighbours is compared with the rest of its group, since edited copies are often closer to
their original than to each other. What is still open then is narrowed down by counts of
word groups, which can't rule out a near pair: see ``first_groups`` and ``close_pairs``.
Only the pairs that are left are aligned, those of the most connected texts first.

Defined results: a NULL text counts as empty, and all empty texts are copies; a
text of fewer than five words is one group. Case and white space don't count. Keys may
be NULL or repeated; a class has a NULL ``class_id`` only if all its keys are NULL.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.session import fresh_path, send_package
from sparkshape.sources.files import read_table

GROUP_WORDS = 5
SKETCHES = 16
SKETCH_GROUPS = 3
LEAST_SIMILARITY = 0.8
LARGE_GROUP = 64  # texts in an open group whose first groups are looked at
COUNTER_BITS = 22  # of a group's hash, which choose its counter
COUNTER_PARTS = 16  # tasks that the counters are dealt to
MOST_COUNTED = 255
PROFILE_COUNTS = 256  # counts that describe the word groups of a text
BLOCK_TEXTS = 2048  # texts of a group that one task compares with as many others
SMALL_BLOCKS = 256  # blocks that all small groups are dealt to
MORE_PAIRS = 8  # times as many pairs of a text are aligned in each round as in the one before
_ODD = np.random.default_rng(11).integers(1, 2**63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_groups(text: str | None) -> np.ndarray:
    """The hash of every group of five neighbouring words, in the order of the text."""
    words = np.array([crc32(w) for w in (text or "").lower().encode("utf-8", "replace").split()], np.uint64)
    size = min(GROUP_WORDS, max(1, len(words)))
    groups = np.zeros(max(1, len(words) - size + 1), np.uint64)
    for i in range(size if len(words) else 0):
        groups = mixed(groups * np.uint64(31) + words[i : i + len(groups)])
    return groups


def labelled_groups(groups: np.ndarray) -> np.ndarray:
    """The groups with their occurrence numbers mixed in."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    first = np.ones(len(groups), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    if first.all():
        return groups
    at = np.arange(len(groups))
    occurrence = np.empty(len(groups), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mixed(groups + occurrence * np.uint64(0x9E3779B97F4A7C15))


def sketches(text: str | None) -> tuple[int, np.ndarray]:
    """A digest of the whole text's groups, and its sketches, each hashed to one number."""
    groups = labelled_groups(word_groups(text))
    take = min(SKETCH_GROUPS, len(groups))
    ranks = groups[None, :] * _ODD[:, None]
    places = np.argpartition(ranks, take - 1, axis=1)[:, :take] if take < len(groups) else np.tile(np.arange(take), (SKETCHES, 1))
    chosen = groups[np.sort(places, axis=1)]
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(take):
        keys = mixed(keys * np.uint64(31) + chosen[:, i])
    weights = mixed(np.arange(1, len(groups) + 1, dtype=np.uint64)) | np.uint64(1)
    return int((groups * weights).sum(dtype=np.uint64).astype(np.int64)), keys.astype(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> float:
    """Groups in the best alignment of two texts over all their groups; 0 where it is below ``least``.

    The longest common subsequence is found with one bit per group of ``a`` within
    the band of offsets that a pair of that similarity can have, so a long text costs
    its length times the band.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    short = min(len(a), len(b))
    same = a[:short] == b[:short]
    head = short if same.all() else int(same.argmin())
    same = a[len(a) - short + head :][::-1] == b[len(b) - short + head :][::-1]
    tail = short - head if same.all() else int(same.argmin())
    left, right = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    band = int(total - 2 * needed) + 1
    places: dict[int, list[int]] = {}
    for i, group in enumerate(left):
        places.setdefault(group, []).append(i)
    free = every = (1 << 2 * band + 1) - 1  # one bit for each place of the band
    aligned = head + tail
    for j, group in enumerate(right):
        low = j - band
        if low > 0:  # the band moves on by one place
            aligned += ~free & 1
            free = free >> 1 | 1 << 2 * band
        if near := places.get(group):
            low = max(low, 0)
            found = sum(1 << i - low for i in near[bisect_left(near, low) : bisect_right(near, j + band)]) & free
            free = (free + found | free - found) & every
    aligned += 2 * band + 1 - free.bit_count()
    similarity = aligned / (total - aligned)
    return similarity if similarity >= least else 0.0


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``: the smallest id of each connected component of ``links`` (``a``, ``b``).

    Every id takes the smallest root that it, its neighbours or its own root point
    to, until nothing changes; following roots makes long chains quick.
    """
    both = links.union(links.select("b", "a")).toDF("id", "to")
    pointers = stored(both.groupBy("id").agg(F.min("to").alias("to")).select("id", F.least("id", "to").alias("root")), "roots")
    while True:
        near = both.join(pointers.toDF("to", "theirs"), "to").select("id", F.col("theirs").alias("root"))
        ahead = pointers.toDF("id", "to").join(pointers.toDF("to", "root"), "to").select("id", "root")
        joined = pointers.union(near).union(ahead).groupBy("id").agg(F.min("root").alias("root"))
        moved = stored(joined, "roots")
        if moved.exceptAll(pointers).isEmpty():
            return moved
        pointers = moved


def first_groups(groups: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest labelled groups of a text, and which of them count when it is the shorter of two.

    Near texts share at least s / (1 + s) of all groups of both (s: the least similarity).
    So they share s of the longer text's groups and 2s / (1 + s) of the shorter one's.
    In any common order, one shared group is then among the first that are left over in each.
    """
    ordered = groups[np.lexsort((groups, counts[groups >> np.uint64(64 - COUNTER_BITS)]))]
    left = [len(groups) - int(np.ceil(len(groups) * share - 1e-6)) + 1 for share in (LEAST_SIMILARITY, 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY))]
    return ordered[: left[0]].astype(np.int64), np.arange(min(left[0], len(groups))) < left[1]


def with_partners(texts: DataFrame) -> DataFrame:
    """The ``id`` of each text (``id``, ``text``) that shares one of its first groups with another."""

    shift, size = np.uint64(64 - COUNTER_BITS), (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.uint8)
        for batch in batches:
            for text in batch["text"]:
                places, n = np.unique(labelled_groups(word_groups(text)) >> shift, return_counts=True)
                total[places] = np.minimum(total[places] + n, MOST_COUNTED)
        for part, counts in enumerate(total.reshape(COUNTER_PARTS, size)):
            if len(used := np.flatnonzero(counts)):
                yield pd.DataFrame({"part": [part], "places": [used.astype(np.uint32).tobytes()], "n": [counts[used].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint8)
        for batch in batches:
            part = batch["part"].iat[0]
            for places, n in zip(batch["places"], batch["n"]):
                places = np.frombuffer(places, np.uint32)
                total[places] = np.minimum(total[places].astype(np.int64) + np.frombuffer(n, np.uint8), MOST_COUNTED)
        yield pd.DataFrame({"part": [part], "counts": [total.tobytes()]})

    counted = texts.select("text").mapInPandas(count, "part int, places binary, n binary")
    counts = np.zeros((COUNTER_PARTS, size), np.uint8)
    for part, total in counted.groupBy("part").applyInPandas(add, "part int, counts binary").collect():
        counts[part] = np.frombuffer(total, np.uint8)
    counts = counts.reshape(-1)

    def firsts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [first_groups(labelled_groups(word_groups(t)), counts) for t in batch["text"]]
            if found:
                values, leads = map(np.concatenate, zip(*found))
                ids = np.repeat(batch["id"].to_numpy(), [len(v) for v, _ in found])
                shared = counts[values.view(np.uint64) >> shift] > 1  # what is counted once has no partner
                yield pd.DataFrame({"id": ids[shared], "value": values[shared], "leads": leads[shared]})

    entries = stored(texts.select("id", "text").mapInPandas(firsts, "id long, value long, leads boolean"), "first-groups")
    shared = entries.groupBy("value").agg(F.count("*").alias("n"), F.max("leads").alias("leads")).where("n > 1 and leads")
    return entries.join(shared, "value", "left_semi").select("id").distinct()


def profile(text: str | None) -> tuple[int, bytes]:
    """The number of groups in a text, and how many of them fall into each of ``PROFILE_COUNTS`` parts (255: or more)."""
    groups = labelled_groups(word_groups(text))
    counts = np.bincount((groups >> np.uint64(32)).astype(np.int64) % PROFILE_COUNTS, minlength=PROFILE_COUNTS)
    return len(groups), np.minimum(counts, 255).astype(np.uint8).tobytes()


def close_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a group but of different classes whose profiles allow them to be near.

    ``block`` has whole groups, or the texts of two parts of a large one (``part``, ``low``,
    ``high``). Whatever one text has more of in its profile is missing in the other, so the
    rest is the most that the two can share.
    """
    block = block.sort_values(["value", "class"])
    block["kind"] = block.groupby(["value", "class"]).ngroup()
    block["group"] = block.groupby("value").ngroup()
    whole = block["low"].iat[0] == block["high"].iat[0]
    xs, ys = block[block["part"] == block["low"]], block[block["part"] == block["high"]]
    profiles, others = (np.frombuffer(b"".join(t["profile"]), np.uint8).reshape(-1, PROFILE_COUNTS) for t in (xs, ys))
    others = np.ascontiguousarray(others.T)
    sizes, ids = ys["size"].to_numpy(), ys["id"].to_numpy()
    begin, start, end, stop = (
        np.searchsorted(ys[c].to_numpy(), xs[c].to_numpy(), side)
        for c, side in [("group", "left"), ("kind", "left"), ("kind", "right"), ("group", "right")]
    )
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, (x, size) in enumerate(zip(xs["id"].to_numpy(), xs["size"].to_numpy())):
        for part in [slice(end[i], stop[i])] if whole else [slice(begin[i], start[i]), slice(end[i], stop[i])]:
            if part.start < part.stop:
                theirs, mine = others[:, part], profiles[i][:, None]
                missing = (np.maximum(theirs, mine) - theirs).sum(0, dtype=np.uint16).astype(np.int64)
                near = ids[part][size - missing >= LEAST_SIMILARITY * (size + sizes[part]) / (1 + LEAST_SIMILARITY) - 1e-6]
                a.append(np.minimum(near, x))
                b.append(np.maximum(near, x))
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def open_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a ``value`` in ``members``, are in different classes and may be near.

    Large groups are dealt into parts, and every two parts meet by themselves; small groups come together.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([profile(t) for t in batch["text"]], columns=["size", "profile"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), found], axis=1)

    def still_open(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy("value").agg(F.count("*").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
        return rows.select("value", "id", "class").join(groups.where("least <> most").select("value", "n"), "value")

    members = stored(still_open(members), "open")
    large = members.where(F.col("n") > LARGE_GROUP).select("id").distinct()
    if not large.isEmpty():
        partners = with_partners(texts.join(large, "id", "left_semi")).withColumn("partner", F.lit(True))
        members = members.join(partners, "id", "left").where((F.col("n") <= LARGE_GROUP) | F.col("partner"))
        members = stored(still_open(members), "open")
    profiles = texts.join(members.select("id").distinct(), "id", "left_semi").select("id", "text")
    profiles = profiles.mapInPandas(describe, "id long, size long, profile binary")
    parts = F.ceil(F.col("n") / BLOCK_TEXTS)
    dealt = members.withColumns({"parts": parts, "part": F.pmod(F.xxhash64("id"), parts)}).join(profiles, "id")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    dealt = dealt.withColumn("block", F.when(F.col("n") > LARGE_GROUP, F.col("value")).otherwise(F.pmod("value", F.lit(SMALL_BLOCKS))))
    keys = ["block", "low", "high"]
    spread = dealt.repartition(int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)  # little data, much work
    return spread.groupBy(*keys).applyInPandas(close_pairs, "a long, b long").distinct()


def text_id(text: Column) -> Column:
    """The number by which ``text_classes`` knows a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_classes(df: DataFrame, text: str = "text") -> DataFrame:
    """``id`` of every distinct text and ``class``, the same for all near copies."""
    send_package(df.sparkSession)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([sketches(t) for t in batch["text"]], columns=["digest", "keys"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), found], axis=1)

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [aligned_similarity(word_groups(x), word_groups(y)) > 0 for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[near, ["a", "b"]]

    documents = df.select(text_id(F.col(text)).alias("id"), F.col(text).alias("text"))
    facts = stored(documents.mapInPandas(sketch, "id long, digest long, keys array<long>"), "sketches")
    texts = facts.groupBy("digest").agg(F.min(F.struct("id", "keys")).alias("t"))
    entries = texts.select("t.id", F.explode("t.keys").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared, "value"), "members")
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    involved = documents.join(weights, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))
    involved = stored(involved.join(weights, "id"), "candidates")
    first = members.join(weights, "id").groupBy("value").agg(F.max(F.struct("weight", "id")).alias("first"))
    members = stored(members.join(first, "value").select("value", "id", F.col("first.id").alias("first")).where("id <> first"), "members")

    def linked(pairs: DataFrame) -> DataFrame:
        xs, ys = involved.select("id", "text").toDF("a", "x"), involved.select("id", "text").toDF("b", "y")
        return stored(pairs.join(xs, "a").join(ys, "b").mapInPandas(similar, "a long, b long"), "links")

    def with_class(rows: DataFrame, name: str, of: str) -> DataFrame:
        if classes is None:
            return rows.withColumn(name, F.col(of))
        return rows.join(classes.toDF(of, "root"), of, "left").withColumn(name, F.coalesce("root", of)).drop("root")

    links = linked(members.select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")).distinct())
    classes = None if links.isEmpty() else components(links)
    pairs = stored(open_pairs(with_class(members, "class", "id"), involved), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    ordered = pairs.join(ends.toDF("a", "a_pairs"), "a").join(ends.toDF("b", "b_pairs"), "b")
    x, y = F.struct(F.col("a_pairs").alias("n"), F.col("a").alias("id")), F.struct(F.col("b_pairs").alias("n"), F.col("b").alias("id"))
    ordered = ordered.select("a", "b", F.least(x, y).alias("x"), F.greatest(x, y).alias("y"))
    place = F.row_number().over(Window.partitionBy("x.id").orderBy(F.desc("y")))
    pairs = stored(ordered.select("a", "b", place.alias("place")), "pairs")
    turn = 1
    while not pairs.isEmpty():
        now = F.col("place") <= MORE_PAIRS**turn
        links = linked(pairs.where(now).select("a", "b"))
        pairs = pairs.where(~now)
        if not links.isEmpty():
            classes = components(links if classes is None else links.union(classes.toDF("a", "b")))
            pairs = with_class(with_class(pairs, "x", "a"), "y", "b").where("x <> y").select("a", "b", "place")
        pairs = stored(pairs, "pairs")
        turn += 1
    known = texts.select("digest", F.col("t.id").alias("class"))
    if classes is not None:
        known = known.join(classes.toDF("class", "root"), "class", "left").select("digest", F.coalesce("root", "class").alias("class"))
    return facts.select("id", "digest").distinct().join(known, "digest").select("id", "class")


def near_classes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of every row and ``class_id``: the smallest key among the row's near copies."""
    rows = df.select(F.col(key).alias("key"), text_id(F.col(text)).alias("id"))
    found = stored(rows.join(text_classes(df, text), "id").select("key", "class"), "classes")
    smallest = found.groupBy("class").agg(F.min("key").alias("class_id"))
    return found.join(smallest, "class").select(F.col("key").alias(key), "class_id")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_classes(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each class of near copies, the one with the smallest ``doc_id``; NULL comes last."""
    numbered = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row")
    found = near_classes(numbered.select(place.alias("place"), "text"), "place")
    first = found.where("place.__row = class_id.__row").select("place.__row")
    return numbered.join(first, "__row", "left_semi").select(documents.columns)
