"""Bounded, repeatable samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(df: DataFrame, label: str, per_label: int, key: str) -> pd.DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``; labels with fewer rows come whole.

    Two passes: rows are counted by label, then those whose hash falls below the
    label's share are brought to the driver. NULL labels are left out.
    """
    labelled = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return df.limit(0).toPandas()
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_label / n)])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return labelled.where(draw < share[F.col(label)]).toPandas().sort_values([key, label], ignore_index=True)
