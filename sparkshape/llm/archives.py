"""Web archives (WARC): records, their places in files, and audits of replicas.

An audit never compares two archives record by record. Each record is hashed.
Records whose offsets fall into the same ``RANGE_BYTES`` of a file form a range,
``FANOUT`` neighbouring ranges form a larger one, up to one root for each file;
the hash of a range covers the offsets, lengths and hashes below it. Roots of two
replicas are compared first, and only below ranges that differ are the next ones
compared, down to the damaged records.

Only hashes are shuffled. A range holds a bounded number of records, since records
have a least length, so no group grows with the archive. Defined results: NULL
content is an empty record; a file that one replica lacks is reported record by
record; records at the same offset of a file are told apart by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkshape.session import fresh_path, send_package

RANGE_BYTES = 1 << 18
FANOUT = 16
FILE_RECORDS = 2000
LINE = "\r\n"


def page_records(pages: DataFrame, key: str, url: str, content: str, date: str) -> DataFrame:
    """One WARC resource record for each page: ``key`` and ``record``, its bytes."""
    body = F.coalesce(F.col(content).cast("binary"), F.lit(b""))
    head = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.col(url), F.lit("about:blank"))),
        F.concat(F.lit("WARC-Date: "), F.lit(date)),
        F.concat(F.lit("WARC-Record-ID: <urn:sha1:"), F.sha1(F.concat(F.col(key).cast("string").cast("binary"), body)), F.lit(">")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
        F.lit(LINE),
    )
    return pages.select(key, F.concat(head.cast("binary"), body, F.lit((LINE * 2).encode())).alias("record"))


def record_digests(records: DataFrame, key: str, files: int) -> DataFrame:
    """Place records in ``files`` files, in the order of ``key``: ``file``, ``offset``, ``length``, ``digest``, ``key``."""
    small = records.select(
        F.pmod(F.xxhash64(key), F.lit(files)).alias("file"),
        key,
        F.octet_length("record").cast("long").alias("length"),
        F.sha2("record", 256).alias("digest"),
    )
    before = Window.partitionBy("file").orderBy(key, "digest").rowsBetween(Window.unboundedPreceding, -1)
    return small.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files: ``file`` (its name), ``offset``, ``length`` and ``digest``.

    Files are read whole by one task each, so they should be of the usual size
    (up to a gigabyte). Bytes that don't form a record end the reading of a file
    and are reported as one record.
    """
    send_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        import re

        length_line = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows, at = [], 0
                while at < len(data):
                    head = data.find(b"\r\n\r\n", at)
                    found = length_line.search(data, at, head + 2) if head >= 0 and data.startswith(b"WARC/", at) else None
                    end = head + 4 + int(found[1]) + 4 if found else len(data)
                    end = min(end, len(data))
                    rows.append((name.rpartition("/")[2], at, end - at, hashlib.sha256(data[at:end]).hexdigest()))
                    at = end
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "digest"])

    return files.mapInPandas(split, "file string, offset long, length long, digest string")


def range_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Hashes of the ranges of each level, the smallest ranges first, one root for each file last."""
    spark = digests.sparkSession
    parts = digests.select(
        "file", F.col("offset").alias("at"), F.concat_ws(":", "offset", "length", "digest").alias("digest")
    )
    levels, width = [], RANGE_BYTES
    for _ in range(height):
        ranges = parts.groupBy("file", F.floor(F.col("at") / width).alias("node")).agg(
            F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"]), ","), 256).alias("digest")
        )
        path = fresh_path(spark, "ranges")
        ranges.write.parquet(path)
        levels.append(spark.read.parquet(path))
        parts, width = levels[-1].withColumnRenamed("node", "at"), FANOUT
    return levels


def below(ranges: DataFrame, suspects: DataFrame) -> DataFrame:
    """The ranges that lie in one of the suspected ranges of the level above."""
    above = ranges.withColumn("above", F.floor(F.col("node") / FANOUT))
    return above.join(suspects.withColumnRenamed("node", "above"), ["file", "above"], "left_semi").drop("above")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ.

    Both have ``file``, ``offset``, ``length`` and ``digest``. Returns these places
    with both digests and ``fault``: ``changed``, ``missing`` or ``added`` in the
    second replica.
    """
    last = first.select("offset").union(second.select("offset")).agg(F.max("offset")).first()[0]
    height, width = 1, RANGE_BYTES
    while last is not None and last >= width:
        height, width = height + 1, width * FANOUT
    suspects = None
    for a, b in reversed(list(zip(range_levels(first, height), range_levels(second, height)))):
        if suspects is not None:
            a, b = below(a, suspects), below(b, suspects)
        both = a.withColumnRenamed("digest", "x").join(b.withColumnRenamed("digest", "y"), ["file", "node"], "full")
        suspects = both.where(~F.col("x").eqNullSafe(F.col("y"))).select("file", "node")

    def numbered(records: DataFrame) -> DataFrame:
        inside = records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "node"], "left_semi")
        same_place = Window.partitionBy("file", "offset").orderBy("length", "digest")
        return inside.select("file", "offset", "length", "digest", F.row_number().over(same_place).alias("number"))

    x, y = numbered(first).alias("x"), numbered(second).alias("y")
    pairs = x.join(y, ["file", "offset", "number"], "full").where(
        ~(F.col("x.digest").eqNullSafe(F.col("y.digest")) & F.col("x.length").eqNullSafe(F.col("y.length")))
    )
    fault = F.when(F.col("y.digest").isNull(), "missing").when(F.col("x.digest").isNull(), "added").otherwise("changed")
    return pairs.select(
        "file", "offset", F.coalesce("x.length", "y.length").alias("length"), F.col("x.digest").alias("first_digest"),
        F.col("y.digest").alias("second_digest"), fault.alias("fault"),
    )
