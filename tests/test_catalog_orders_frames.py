"""Field catalogues, order lines, moving frames, CSV fields and resumed loads on rows written by hand."""

import random
from decimal import Decimal
from statistics import median

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkshape.functions.json_walk import concrete_leaves
from sparkshape.operators.aggregates import moving_aggregate, row_counter, sorted_median
from sparkshape.plans.field_catalog import field_catalog
from sparkshape.plans.orders import line_totals
from sparkshape.sources.files import read_csv
from sparkshape.sources.tables import ensure_table


def test_fields_of_all_sources_merge(spark):
    docs = [
        ("b.doc", '{"a":1,"e":[],"m":[1,"x"]}'),
        ("b.doc", '{"a":1,"e":[],"m":[1,"x"]}'),
        ("a.doc", ' {"a":1.5,"e":[true],"n":null,"o":{}} '),
        ("a.doc", "7"),
        ("a.doc", "[2]"),
        ("a.doc", '{"a":'),
        ("a.doc", None),
    ]
    expected = {
        "a": ("DOUBLE", ["a.doc", "b.doc"], 3),
        "e[]": ("BOOLEAN", ["a.doc", "b.doc"], 3),
        "m[]": ("STRING", ["b.doc"], 2),
        "n": ("STRING", ["a.doc"], 1),
        "o": ("STRUCT<>", ["a.doc"], 1),
        "[]": ("BIGINT", ["a.doc"], 1),
    }
    for rows in (docs, docs[::-1]):
        found = field_catalog(spark.createDataFrame(rows, "source string, doc string").repartition(3)).collect()
        assert {r["path"]: (r["type"], r["sources"], r["n_docs"]) for r in found} == expected


def test_only_whole_order_lines_count(spark):
    top = 2**63 - 1
    docs = [
        (1, "p", '{"order":{"lines":[{"sku":"A","qty":2},{"sku":"A","qty":2},{"sku":"B","qty":1.0},{"sku":7,"qty":1},5,null]}}'),
        (1, "p", '{"order":{"lines":[{"sku":"A","qty":2},{"sku":"A","qty":2},{"sku":"B","qty":1.0},{"sku":7,"qty":1},5,null]}}'),
        (2, "p", '{"order":{"lines":[{"sku":"A","qty":1,"qty":-3},{"sku":"a","qty":1e2},{"sku":"C","qty":"4"}]}}'),
        (3, "p", '{"order":{"lines":{"sku":"A","qty":2}}}'),
        (4, "p", '[{"order":{"lines":[{"sku":"A","qty":2}]}}]'),
        (5, "p", '{"Order":{"lines":[{"sku":"A","qty":2}]}}'),
        (6, "q", f'{{"order":{{"lines":[{{"sku":"","qty":{top}}},{{"sku":"","qty":{top}}},{{"sku":"","qty":{top + 1}}}]}}}}'),
        (7, "q", '{"order":{"lines":[{"sku":"A","qty":2}]}'),
        (8, "q", None),
        (9, "q", '{"order":{"lines":[{"sku":null,"qty":2},{"sku":"N","qty":null},{"qty":1}]}}'),
    ]
    totals = line_totals(spark.createDataFrame(docs, "payload_id long, producer string, doc string"))
    assert {tuple(r) for r in totals.collect()} == {("p", "A", 2, 3, Decimal(1)), ("q", "", 1, 2, Decimal(2 * top))}
    assert totals.schema["quantity"].dataType.simpleString() == "decimal(38,0)"
    plan = totals._jdf.queryExecution().toString()
    assert "Python" not in plan and "MapIn" not in plan


def test_moving_frames_equal_the_plain_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 1, 2, 3]), rnd.choice([None, 5, 1, 8, 2])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, part string, day int, amount int").repartition(4)
    frame = Window.partitionBy("part").orderBy(F.col("day").asc_nulls_first(), "id").rowsBetween(-6, 0)
    frames = {r["id"]: r for r in df.select("id", F.collect_list("amount").over(frame).alias("known"), F.count("*").over(frame).alias("n")).collect()}
    for stretch in (7, 20, 1000):
        medians = moving_aggregate(df, "amount", sorted_median(), ["day", "id"], 7, ["part"], "moved", stretch).collect()
        assert {r["id"]: r["moved"] for r in medians} == {i: median(r["known"]) if r["known"] else None for i, r in frames.items()}
        counts = moving_aggregate(df, "amount", row_counter(), ["day", "id"], 7, ["part"], "moved", stretch).collect()
        assert {r["id"]: r["moved"] for r in counts} == {i: r["n"] for i, r in frames.items()} and len(counts) == 300
    assert moving_aggregate(df.limit(0), "amount", sorted_median(), ["id"], 7).count() == 0


def test_a_bad_csv_field_leaves_its_neighbours_alone(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('" 2 ",3,x\n"4,5,6\n２, 7 ,"8",9\n1.5,,3000000000\n+1\n', encoding="utf-8")
    rows = read_csv(spark, str(path), "a INT, b INT, c INT").collect()
    assert [tuple(r) for r in rows] == [(2, 3, None), (None, 5, 6), (None, 7, 8), (None, None, None), (1, None, None)]


def test_a_new_catalog_sees_rows_of_earlier_sessions(spark, tmp_path):
    ensure_table(spark, "loads_before", "id INT, part INT", str(tmp_path / "t"), ["part"])
    spark.sql("INSERT INTO loads_before VALUES (1, 1), (2, 2)")
    ensure_table(spark, "loads_after", "id INT, part INT", str(tmp_path / "t"), ["part"])
    assert spark.table("loads_after").count() == 2


def test_an_empty_key_is_not_the_root(spark):
    df = spark.createDataFrame([('{"":{"x":1},"x":2}',)], "t string").select(F.explode(concrete_leaves(F.col("t"))).alias("l"))
    assert {(r["l"]["path"], r["l"]["value"]) for r in df.collect()} == {(".x", "1"), ("x", "2")}
