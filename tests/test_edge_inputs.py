"""Inputs that are rare in practice; all texts are made up for the tests."""

import json

from pyspark.sql import functions as F

from sparkshape.functions.json import parse_document
from sparkshape.operators.aggregates import row_counter, window_aggregate
from sparkshape.plans import payloads, queue, readings
from sparkshape.sources.files import read_csv, read_parquet, read_split, write_parquet, write_split
from sparkshape.streaming.files import dedupe_sink, read_deduped


def write_payloads(spark, folder, docs, producer="p"):
    rows = [(i, producer, 1, doc) for i, doc in enumerate(docs)]
    df = spark.createDataFrame(rows, "payload_id long, producer string, batch_no int, doc string")
    df.withColumn("received_at", F.lit("2026-03-02").cast("timestamp_ntz")).write.parquet(f"{folder}/payloads.parquet")
    return str(folder)


def test_thousands_of_escapes_in_one_string(spark, tmp_path):
    folder = write_payloads(spark, tmp_path, [json.dumps({"a": "\u00e9\n" * 50_000})])
    assert [tuple(r)[1:3] for r in payloads.path_types(spark, folder).collect()] == [("a", "STRING")]
    assert payloads.duplicate_keys(spark, folder).count() == 0
    assert payloads.schema_by_producer(spark, folder).first()["schema"] == "STRUCT<a: STRING>"


def test_only_single_values_are_documents(spark):
    good = ['{"a":1}', "[1,2]", "3", '"x"', "null", "{}", "[]", ' {"a":[{}]} ']
    bad = ["1,2", "1],[2", '1,"a":2', "1}", "{} {}", "[1] x", "", "]", '{"a":1}}', '"a" "b"', "1],\"v\":[2"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = df.select("t", parse_document("t").isNotNull().alias("ok")).collect()
    assert {r["t"] for r in got if r["ok"]} == set(good)


def test_repeated_key_beside_a_string_that_ends_in_an_escaped_colon(spark, tmp_path):
    folder = write_payloads(spark, tmp_path, ['{"a":1,"a":2,"l":["x","\\u003a"]}', '{"a":1,"l":["x:"]}'])
    assert [r["payload_id"] for r in payloads.duplicate_keys(spark, folder).collect()] == [0]


def test_empty_array_is_no_type_conflict(spark, tmp_path):
    folder = write_payloads(spark, tmp_path, ['{"a":[]}', '{"a":1}', '{"b":"x"}', '{"b":1}'])
    assert [r["path"] for r in payloads.type_conflicts(spark, folder).collect()] == ["b"]


def test_integer_of_forty_digits_is_a_fault(spark):
    row = ",".join(["1", "9" * 40, *["1"] * 9])
    df = spark.createDataFrame([(row,)], "line string")
    assert df.select(readings.line_fault(F.col("line"))).first()[0] == "bad_value"


def test_csv_keeps_lines_of_spaces(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1, 2\n\n   \n3,x,4\n")
    got = read_csv(spark, str(tmp_path / "a.csv"), "a int, b int").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2), (3, None), (None, None)]


def test_split_of_no_rows(spark, tmp_path):
    df = spark.createDataFrame([], "a int, part string")
    write_split(df, str(tmp_path / "x"), "part")
    assert read_split(df, str(tmp_path / "x"), "part", "one").columns == ["a"]
    empty = spark.createDataFrame([], "request_id long, queue string, sent_at timestamp_ntz, body string")
    assert queue.answer_send_messages(empty, str(tmp_path / "y")).count() == 0


def test_append_keeps_earlier_files(spark, tmp_path):
    for i in range(2):
        write_parquet(spark.createDataFrame([(i,)], "a int"), str(tmp_path / "x"))
    assert sorted(r[0] for r in read_parquet(spark, str(tmp_path / "x")).collect()) == [0, 1]


def test_sink_starts_again_after_a_batch_that_died_while_writing(spark, tmp_path):
    (tmp_path / "x" / "_batch_id=0" / "_temporary").mkdir(parents=True)
    sink = dedupe_sink(str(tmp_path / "x"), ["a"], ["b"])
    sink(spark.createDataFrame([(1, 1), (1, 2)], "a int, b int"), 0)
    sink(spark.createDataFrame([(1, 3), (2, 4)], "a int, b int"), 1)
    assert sorted(map(tuple, read_deduped(spark, str(tmp_path / "x")).collect())) == [(1, 1), (2, 4)]


def test_window_aggregate_over_many_keys(spark):
    n = 210_000
    got = window_aggregate(spark.range(n).withColumn("v", F.lit(1)), "v", row_counter(), ["id"], out="n")
    assert got.where("n <> id + 1").count() == 0 and got.count() == n
