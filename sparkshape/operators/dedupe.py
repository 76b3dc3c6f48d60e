"""Removing repeated rows: exact copies, and later arrivals of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` where rows sharing a key are identical copies.

    Planned as an aggregate with a map-side partial step, so even a key
    copied a great many times reaches the shuffle at most once per input
    partition.
    """
    return df.dropDuplicates(list(key))


def keep_earliest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order`` (then by all other columns).

    ``min`` over a struct led by the ordering columns is an ordinary partial
    aggregate, so a hot key is reduced before it is shuffled, never collected.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in order + rest]
    )
