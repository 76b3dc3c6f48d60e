"""JSON documents: validity, schema inference and leaf paths, on small made-up documents."""

import pytest
from pyspark.sql import functions as F

from sparkshape.functions.json import document_status, parse_document, storable_ddl
from sparkshape.functions.json_paths import json_path_types, json_schema_agg, merge_path_types, parse_json_column
from sparkshape.session import allow_repeated_json_keys


def infer(spark, docs, partitions=1):
    df = spark.createDataFrame([(d,) for d in docs], "doc string").repartition(partitions)
    return json_schema_agg(df, "doc").first()["schema"]


def test_objects_union_fields(spark):
    ddl = infer(spark, ['{"a": 1}', '{"b": "x"}', '{"a": 2, "c": true}'])
    assert ddl == "STRUCT<a: BIGINT, b: STRING, c: BOOLEAN>"


def test_integer_with_double_widens(spark):
    assert infer(spark, ['{"a": 1}', '{"a": 1.5}']) == "STRUCT<a: DOUBLE>"


def test_integer_with_string_is_string(spark):
    assert infer(spark, ['{"a": 1}', '{"a": "x"}']) == "STRUCT<a: STRING>"


def test_null_yields_to_a_type(spark):
    assert infer(spark, ['{"a": 1}', '{"a": null}']) == "STRUCT<a: BIGINT>"
    assert infer(spark, ['{"a": null}']) == "STRUCT<a: STRING>"


def test_empty_array_yields_to_typed_array(spark):
    assert infer(spark, ['{"a": []}', '{"a": [{"x": 1}]}']) == "STRUCT<a: ARRAY<STRUCT<x: BIGINT>>>"
    assert infer(spark, ["[]"]) == "ARRAY<STRING>"


def test_array_elements_all_inspected(spark):
    assert infer(spark, ['[{"a": 1}, {"b": 2}]']) == "ARRAY<STRUCT<a: BIGINT, b: BIGINT>>"


def test_nested_structs_and_arrays_kept(spark):
    assert infer(spark, ['{"d": {"x": 1}, "e": [[1]]}']) == "STRUCT<d: STRUCT<x: BIGINT>, e: ARRAY<ARRAY<BIGINT>>>"


def test_struct_against_scalar_is_string(spark):
    assert infer(spark, ['{"a": 1}', '{"a": {"b": 1}}']) == "STRUCT<a: STRING>"


def test_inference_ignores_order_and_partitioning(spark):
    docs = ['{"a": 1, "n": {"x": [1, 2]}}', '{"a": 2.5}', '{"n": {"y": "s"}}', '{"b": []}', '{"b": [true]}'] * 3
    one = infer(spark, docs, 1)
    assert infer(spark, list(reversed(docs)), 5) == one


def test_invalid_documents_are_skipped(spark):
    docs = ['{"a": 1}', None, "", "   ", '{"a": ', '{"a": 1} trailing', '  {"a": 2}\n']
    assert infer(spark, docs) == "STRUCT<a: BIGINT>"
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    status = [r[0] for r in df.select(document_status("doc")).collect()]
    assert status == [None, "null", "blank", "blank", "malformed", "malformed", None]


def test_no_documents_gives_string(spark):
    assert infer(spark, [None, "oops"]) == "STRING"


def test_inferred_ddl_parses_documents(spark):
    docs = ['{"a": 1, "n": {"x": "s"}}', '{"a": 2.5, "l": [1, 2]}']
    ddl = infer(spark, docs)
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    rows = df.select(F.from_json("doc", ddl).alias("v")).collect()
    assert rows[0]["v"]["a"] == 1.0 and rows[0]["v"]["n"]["x"] == "s" and rows[1]["v"]["l"] == [1, 2]


def test_repeated_key_keeps_last_value(spark):
    allow_repeated_json_keys(spark)
    df = spark.createDataFrame([('{"a": 1, "a": "x"}',)], "doc string")
    v = df.select(parse_document("doc").alias("v")).select(F.variant_get("v", "$.a", "string")).first()[0]
    assert v == "x"


def test_empty_array_yields_to_every_type(spark):
    assert infer(spark, ['{"a": []}', '{"a": 1}']) == "STRUCT<a: BIGINT>"
    assert infer(spark, ['{"a": []}', '{"a": {"b": []}}']) == "STRUCT<a: STRUCT<b: ARRAY<STRING>>>"
    assert infer(spark, ["[]", '{"a": 1}']) == "STRUCT<a: BIGINT>"
    assert infer(spark, ["[[], 1]"]) == "ARRAY<BIGINT>"
    assert infer(spark, ["[[]]", "1"]) == "STRING"


def test_awkward_keys_make_a_schema_that_parses(spark):
    docs = ['{"": 1, "a.b": {"c`d": 2, "[]": [true]}, "1": "x", "\u00e9 f": null, "STRUCT": {}}']
    df = spark.createDataFrame([(1, d) for d in docs], "id int, text string")
    row = parse_json_column(df, "text").first()
    assert row["id"] == 1
    assert row["text"].asDict(True) == {
        "": 1, "a.b": {"c`d": 2, "[]": [True]}, "1": "x", "\u00e9 f": None, "STRUCT": "{}"
    }


def test_any_column_is_parsed_under_one_schema(spark):
    df = spark.createDataFrame([('{"a": 1}',), (None,), ("oops",), (' {"a": 2.5, "b": []}',)], "text string")
    rows = [r["text"] and tuple(r["text"]) for r in parse_json_column(df, "text").collect()]
    assert rows == [(1.0, None), None, None, (2.5, [])]
    scalars = spark.createDataFrame([("1",), ("2.5",)], "text string")
    assert [r["text"] for r in parse_json_column(scalars, "text").collect()] == [1.0, 2.5]


def test_leaf_paths(spark):
    doc = '{"a": 1, "d": {"d1": true, "d2": [1.5, 2]}, "e": [], "f": [{"a": "x"}], "g.h": null, "o": {}}'
    df = spark.createDataFrame([(doc,), ("[]",), ("oops",), (None,), ('{"a": 99999999999999999999}',)], "text string")
    assert {tuple(r) for r in json_path_types(df, "text").collect()} == {
        ("a", "BIGINT", 1), ("a", "DOUBLE", 1), ("d.d1", "BOOLEAN", 1), ("d.d2[]", "DOUBLE", 1),
        ("d.d2[]", "BIGINT", 1), ("e[]", "STRING", 1), ("f[].a", "STRING", 1), ("`g.h`", "VOID", 1),
        ("o", "STRUCT<>", 1), ("[]", "STRING", 1),
    }


def test_path_types_of_two_tables_merge(spark):
    one = spark.createDataFrame([('{"a": 1, "b": null, "c": "x"}',)], "text string")
    two = spark.createDataFrame([('{"a": 1.5, "b": true, "c": 1, "d": null}',)], "other string")
    tables = [json_path_types(one, "text"), json_path_types(two, "other")]
    merged = {tuple(r) for r in merge_path_types(*tables).collect()}
    assert merged == {("a", "DOUBLE"), ("b", "BOOLEAN"), ("c", "STRING"), ("d", "STRING")}
    assert {tuple(r) for r in merge_path_types(*reversed(tables)).collect()} == merged


def test_deep_document(spark):
    deep = "[" * 900 + "]" * 900
    df = spark.createDataFrame([(deep,)], "text string")
    valid = df.where(parse_document("text").isNotNull()).count()
    assert json_path_types(df, "text").count() == valid


@pytest.mark.parametrize(
    "ddl,expected",
    [
        ("STRUCT<a: STRUCT<>, b: BIGINT>", "STRUCT<a: STRING, b: BIGINT>"),
        ("STRUCT<STRUCT: STRUCT<>>", "STRUCT<STRUCT: STRING>"),
        ("ARRAY<BIGINT>", "ARRAY<BIGINT>"),
    ],
)
def test_storable_ddl(ddl, expected):
    assert storable_ddl(ddl) == expected


def test_repeated_keys_counted_per_object(spark):
    from sparkshape.functions.json_walk import repeated_key_count

    docs = ['{"a": 1, "a": 2, "b": {"c": 1, "c": 2, "d": 1, "d": 1}}', '{"a": [{"x": 1, "x": 1}]}', '{"a": 1}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    assert [r[0] for r in df.select(repeated_key_count(F.col("doc"))).collect()] == [3, 1, 0]


def test_concrete_leaves_keep_the_written_text(spark):
    from sparkshape.functions.json_walk import concrete_leaves

    doc = '{"n": 110.0, "big": 123456789012345678901, "s": "x", "l": [true, null], "e": [], "o": {}}'
    df = spark.createDataFrame([(doc,)], "doc string")
    leaves = {(x["path"], x["type"], x["value"]) for x in df.select(concrete_leaves(F.col("doc"))).first()[0]}
    assert leaves == {
        ("n", "DOUBLE", "110.0"),
        ("big", "DOUBLE", "123456789012345678901"),
        ("s", "STRING", "x"),
        ("l[0]", "BOOLEAN", "true"),
        ("l[1]", "VOID", None),
        ("e", "ARRAY", "[]"),
        ("o", "STRUCT", "{}"),
    }
