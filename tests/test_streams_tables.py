"""Incremental streams, replayed micro-batches, the batch loader and the wide-row jobs."""

import glob
import os
import threading
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from sparkshape.plans import drops, payload_streams, readings, registry
from sparkshape.session import fresh_path
from sparkshape.streaming.files import dedupe_sink, drain, drain_each, parquet_stream, read_deduped


def land(spark, landing, name, rows):
    spark.createDataFrame(rows, "k bigint, b int, v string").coalesce(1).write.parquet(f"{landing}/{name}")


def test_drain_delivers_only_new_files(spark):
    landing, ck, out = (fresh_path(spark, n) for n in ("l", "ck", "out"))
    seen = []

    def sink(df, batch_id):
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        seen.append(batch_id)

    land(spark, landing, "f1", [(1, 1, "a"), (2, 1, "b")])
    drain(parquet_stream(spark, landing, "k bigint, b int, v string"), ck, sink=sink)
    land(spark, landing, "f2", [(3, 2, "c")])
    drain(parquet_stream(spark, landing, "k bigint, b int, v string"), ck, sink=sink)
    calls = len(seen)
    drain(parquet_stream(spark, landing, "k bigint, b int, v string"), ck, sink=sink)
    assert len(seen) == calls
    got = sorted(r["k"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_folders_are_drained_side_by_side_one_file_at_a_time(spark):
    landing, ck, out = (fresh_path(spark, n) for n in ("landing", "ck", "out"))
    folder = landing.removeprefix("file:")

    def land_file(name, values):
        aside = fresh_path(spark, "aside")
        rows = [(i, 1, v, "x") for i, v in enumerate(values)]
        spark.createDataFrame(rows, drops.SCHEMA_V1).coalesce(1).write.parquet(aside)
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        os.rename(glob.glob(f"{aside.removeprefix('file:')}/part-*")[0], f"{folder}/{name}")

    def drained():
        drops.drain_landing_stats(spark, landing, ck, out, max_files_per_trigger=1)
        rows = drops.outputs(spark, out, "file_name string, n_rows bigint, value_sum bigint")
        assert len(glob.glob(f"{out.removeprefix('file:')}/*/batch_id=*")) == rows.count()
        return sorted((r["file_name"], r["n_rows"], r["value_sum"]) for r in rows.collect())

    assert drained() == []
    land_file("batch=01/a.parquet", [1, 2])
    land_file("batch=01/b.parquet", [None])
    land_file("extra{1}/c.parquet", [3])
    land_file("loose.parquet", [4])
    first = [("batch=01/a.parquet", 2, 3), ("batch=01/b.parquet", 1, 0), ("loose.parquet", 1, 4)]
    assert [r for r in drained() if "c.parquet" not in r[0]] == first and len(drained()) == 4
    land_file("batch=01/d.parquet", [5])
    land_file("batch=02/deep/e.parquet", [6, 6])
    assert {("batch=01/d.parquet", 1, 5), ("batch=02/deep/e.parquet", 2, 12), *first} < set(drained()) and len(drained()) == 6

    both = threading.Barrier(2, timeout=60)  # breaks if the first folder must end before the second begins
    drain_each(spark, landing, lambda part, key: "batch" in part and both.wait())


def test_replayed_batch_is_not_counted_twice(spark):
    table = fresh_path(spark, "dedupe")
    sink = dedupe_sink(table, ["k"], ["b"])
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, 1, "b")], "k bigint, b int, v string")
    second = spark.createDataFrame([(2, 2, "late copy"), (3, 2, "c")], "k bigint, b int, v string")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)  # the same micro-batch delivered again after a failure
    rows = sorted((r["k"], r["b"], r["v"]) for r in read_deduped(spark, table).collect())
    assert rows == [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")]


def test_ingest_separates_clean_rows_from_quarantine(spark):
    table = fresh_path(spark, "ingest")
    sink = payload_streams.ingest_sink(spark.createDataFrame([("p", "object")], "producer string, root_kind string"), table)
    at = datetime(2026, 3, 2)
    # Documents made up for the test.
    first = [(1, "p", 1, at, '{"a":1}'), (2, "p", 1, at, "{"), (3, "q", 1, at, "{}"), (4, "p", 1, at, "[]")]
    second = [(1, "p", 2, at, '{"a":1}'), (2, "p", 2, at, "{"), (5, "p", 2, at, None), (6, "p", 2, at, "{}")]
    sink(spark.createDataFrame([], payload_streams.PAYLOAD_SCHEMA), 0)
    assert payload_streams.read_ingested_payloads(spark, table).count() == 0
    for batch_id, rows in ((1, first), (2, second), (2, second)):
        sink(spark.createDataFrame(rows, payload_streams.PAYLOAD_SCHEMA), batch_id)
    clean = payload_streams.read_clean(spark, table)
    refused = payload_streams.read_quarantine(spark, table)
    assert sorted((r["payload_id"], r["first_batch"]) for r in clean.collect()) == [(1, 1), (6, 2)]
    assert sorted((r["payload_id"], r["status"]) for r in refused.collect()) == [
        (2, "malformed"), (3, "unknown_producer"), (4, "root_mismatch"), (5, "null"),
    ]
    assert spark.read.parquet(f"{table}/*/_table=clean").count() == 2


def test_batch_load_resumes_without_loading_twice(spark, small_dir):
    inserts = spark.read.parquet(os.path.join(small_dir, "registry_inserts.parquet"))
    name = f"registry_{uuid.uuid4().hex[:8]}"
    work = fresh_path(spark, "load")
    registry.batch_load(spark, inserts, name, work, stop_after=3)
    partial_rows = spark.table(name).count()
    resumed = registry.batch_load(spark, inserts, name, work)
    full = registry.batch_load(spark, inserts, f"registry_{uuid.uuid4().hex[:8]}", fresh_path(spark, "load"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))
    assert spark.table(name).count() >= partial_rows
    again = registry.batch_load(spark, inserts, name, work)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_three_ways_to_fill_agree(spark, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "readings.parquet"))
    filled = {r["reading_id"]: r["value5"] for r in readings.fill_nulls(df, 0, ["value5"]).collect()}
    rows = {r["reading_id"]: r["value"] for r in readings.map_rows(
        df, readings.value5_or_zero(), "int", keep=["reading_id"]).collect()}
    batches = {r["reading_id"]: r["value"] for r in readings.map_batches(
        df.repartition(3), readings.value5_or_zero_batch(), "int", keep=["reading_id"]).collect()}
    assert filled == rows == batches
    assert None not in filled.values()


def test_fill_reads_only_the_value_columns(spark, odd_dir):
    df = spark.read.parquet(os.path.join(odd_dir, "readings.parquet"))
    plan = readings.fill_nulls(df.select("value5"), 0, ["value5"])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value5:int>" in plan


def test_line_faults(spark):
    # Made-up CSV lines, one per fault.
    lines = [("",), ("1,2,3",), ("x," + ",".join(["1"] * 10),), ("1," + ",".join(["n/a"] + ["1"] * 9),),
             ("1, 2 ,\"3\"," + ",".join(["4"] * 8),), ("99999999999," + ",".join(["1"] * 10),),
             ("1" + "," * 10,)]
    df = spark.createDataFrame(lines, "line string")
    got = [r[0] for r in df.select(readings.line_fault(F.col("line"))).collect()]
    assert got == ["empty", "field_count", "bad_id", "bad_value", None, "bad_id", None]
