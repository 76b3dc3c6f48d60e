"""Pack tokenized documents into sequences of a fixed length.

Every document is followed by a separator id. Documents longer than a sequence
are cut into full pieces, with the remainder first, so that only that remainder
still needs a place beside others. The open pieces are then packed in groups of
bounded size, each by best-fit decreasing: pieces from long to short, each into
the fullest sequence that still has room.

Dual feasible functions give a lower bound on the number of sequences that any
packing of a group needs. A group that meets its bound is certified: what it
holds is final, but for sequences left with much room, as the last one often is.
Groups with a gap exchange their documents: all of them, together with the
pieces of those roomy sequences, are dealt anew and packed again, for as long as
that saves sequences, ``ROUNDS`` times at most.

Only lengths and digests are shuffled, never texts. Equal keys and repeated rows
do no harm, each row is a document of its own. A NULL or empty text is a piece
that holds the separator alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.llm.tokens import byte_pairs, kept_schema, read_tokenizer
from sparkshape.session import fresh_path, send_package
from sparkshape.sources.files import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 1000  # open pieces packed by one call, on average
ROUNDS = 3
LOOSE_ROOM = 0.125  # a sequence with a larger share of free room takes part in exchanges


def token_pieces(
    df: DataFrame,
    tokenizer_json: str,
    keep: Sequence[str],
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    separator: int = SEPARATOR,
) -> DataFrame:
    """Tokenize whole texts and cut those that exceed ``capacity``.

    Columns ``keep``, then ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``token_ids``: little-endian unsigned 32-bit ids.
    """
    send_package(df.sparkSession)
    source = df.select(*keep, F.col(text).alias("__text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(tokenizer_json)
        end = np.array([separator], "<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(pairs.encode(batch.pop("__text"))):
                ids += end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append(row)
                    pieces.append((piece, start, stop - start, ids[4 * start : 4 * stop]))
            out = batch.iloc[rows].reset_index(drop=True)
            yield out.join(pd.DataFrame(pieces, columns=["piece", "start", "length", "token_ids"]))

    return source.mapInPandas(
        cut, f"{kept_schema(df, keep)}, piece int, start long, length long, token_ids binary"
    )


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can undercut.

    A dual feasible function changes lengths such that whatever fitted into one
    sequence still does; the changed total then bounds the count. Two families
    are tried: one rounds pieces that leave less than ``t`` free up to a full
    sequence and drops those below ``t``, the other rounds to k-ths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(0, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    kept = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    best = int((large * capacity + kept).max())
    for k in range(1, 20):
        scaled = sizes * (k + 1)
        changed = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ changed) // k))
    return math.ceil(best / capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each length its sequence and its place there, and the number of sequences.

    Open sequences are kept by their free room; one bit for each room in use
    makes the tightest fit a bit operation.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use = opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = in_use >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                in_use ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        left = room - length
        if left:
            by_room[left].append(at)
            in_use |= 1 << left
    return sequence, offset, opened


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and any other columns,
    small ones preferably, since they travel along. The result adds
    ``sequence_id`` (unique, not consecutive) and ``offset``; the pieces of a
    sequence follow each other without a gap from 0.
    """
    spark = pieces.sparkSession
    send_package(spark)
    columns = pieces.columns

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    # The random numbers are stored with the rows: a task that runs again can't deal them differently.
    pieces = stored(pieces.withColumn("__deal", F.rand(7)), "pieces")
    is_full = F.col("length") == capacity
    full = pieces.where(is_full).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    schema = f"{kept_schema(pieces, pieces.columns)}, __group long, sequence_id long, offset long, __loose boolean"

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        sequence, offset, opened = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(sequence, weights=lengths)
        has_gap = opened > sequences_needed(lengths, capacity)
        ids = (group["__group"].to_numpy(np.int64) << 32) + sequence
        return group.assign(sequence_id=ids, offset=offset, __loose=has_gap | (room[sequence] > capacity * LOOSE_ROOM))

    def packed(rows: DataFrame, turn: int, count: int) -> tuple[DataFrame, int, int, int]:
        """The rows in new groups; how many sequences there are, and how many sequences and rows are loose."""
        groups = max(1, -(-count // group_pieces))
        group = F.floor(F.pmod(F.col("__deal") * (turn * 997 + 1), F.lit(1.0)) * groups)
        dealt = group * (ROUNDS + 1) + turn  # no two rounds share a number, however many groups they have
        out = stored(
            rows.select(*columns, "__deal", dealt.cast("long").alias("__group"))
            .groupBy("__group")
            .applyInPandas(fit, schema),
            "packed",
        )
        opens = F.col("offset") == 0  # true of one piece in each sequence
        return out, *out.agg(F.count_if(opens), F.count_if(opens & F.col("__loose")), F.count_if("__loose")).first()

    result = [*columns, "sequence_id", "offset"]
    open_pieces = pieces.where(~is_full)
    current, _, loose, rows = packed(open_pieces, 0, open_pieces.count())
    final = full
    for turn in range(1, ROUNDS + 1):
        if loose <= 1:
            break
        anew, used, still_loose, still_rows = packed(current.where("__loose"), turn, rows)
        if used >= loose:
            break
        final = final.unionByName(current.where("not __loose").select(*result))
        current, loose, rows = anew, still_loose, still_rows
    return final.unionByName(current.select(*result))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece, its ids by their CRC-32."""
    return pack_table(read_table(spark, tables_dir, "documents"))


def pack_table(documents: DataFrame) -> DataFrame:
    """The pieces of a table of documents (``doc_id``, ``text``) with their places."""
    pieces = token_pieces(documents, read_tokenizer(), ["doc_id"])
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(digests)
