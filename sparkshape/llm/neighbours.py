"""The next row of a table in the order of a key, without sorting the table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """All columns of ``df``, and ``next_<column>`` from the row with the next larger ``key``.

    The last row is followed by the first. Equal keys are ordered by ``columns``;
    NULL keys come first. The key range is cut at quantiles, and each range is
    sorted by itself; the first row of a range also serves, as a copy, as the
    end of the range before it.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted({c for c in df.approxQuantile(key, steps, 0.2 / ranges) if c is not None}) if steps else []
    place = F.size(F.filter(F.lit([int(c) for c in cuts]), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    place = F.when(F.col(key).isNull(), 0).otherwise(place)
    placed = df.withColumn("__range", place)
    order = [key, *columns]
    # The first row of each range, by its key alone: whoever shares that key may follow the range before.
    firsts = placed.groupBy("__range").agg(F.min(F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key"))).alias("f"))
    first = {r["__range"]: r["f"]["key"] for r in firsts.collect()}
    if not first:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    used = sorted(first)
    before = {r: used[i - 1] for i, r in enumerate(used)}
    table = F.create_map(*[F.lit(x) for r in used for x in (r, before[r])])
    keys = F.create_map(*[x for r in used for x in (F.lit(r), F.lit(first[r]).cast(df.schema[key].dataType))])
    opens = F.col(key).eqNullSafe(keys[F.col("__range")])
    rows = F.array(F.struct(F.col("__range").alias("range"), F.lit(0).alias("copy")))
    both = F.array(
        F.struct(F.col("__range").alias("range"), F.lit(0).alias("copy")),
        F.struct(table[F.col("__range")].alias("range"), F.lit(1).alias("copy")),
    )
    dealt = placed.withColumn("__at", F.explode(F.when(opens, both).otherwise(rows)))
    window = Window.partitionBy("__at.range").orderBy("__at.copy", *order)
    following = dealt.select(*[F.col(f"`{c}`") for c in df.columns], "__at", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return following.where("__at.copy = 0").drop("__at")
