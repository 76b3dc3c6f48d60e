"""Schemas kept over batches, typed tables, compaction and keys of user aggregates; all rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from sparkshape.functions.json_paths import json_schema_agg, losing_places, document_nodes
from sparkshape.operators.aggregates import aggregate
from sparkshape.plans import payload_streams, payloads, queue, schema_gate
from sparkshape.sources import compaction
from sparkshape.sources.files import write_parquet
from sparkshape.sources.typed import read_typed, write_typed

PAYLOADS = "payload_id long, producer string, batch_no int, received_at timestamp_ntz, doc string"


def documents(spark, rows):
    return spark.createDataFrame([(i, p, b, None, d) for i, (p, b, d) in enumerate(rows)], PAYLOADS)


GATE_ROWS = [
    ("a", 1, '{"n": 1, "e": [], "v": null, "s": "x"}', "first"), ("a", 1, "{", "invalid"), ("a", 1, None, "invalid"),
    ("a", 2, ' {"n": 2} ', "known"), ("a", 2, '{"n": 2.5}', "type_change"), ("a", 2, '{"n": null, "e": []}', "known"),
    ("a", 2, '{"e": [1]}', "new_field"), ("a", 2, '{"v": {"k": 1}}', "new_field"), ("a", 2, '{"N": 1}', "new_field"),
    ("a", 2, '{"s": {"deep": 1}}', "known"), ("b", 2, "[1]", "first"), ("b", 2, "7", "first"),
    ("a", 3, '{"n": 3}', "known"), ("a", 3, '{"s": {"other": 2}}', "known"), ("a", 3, '{"e": ["x"]}', "type_change"),
    ("a", 3, '{"v": {"k": 1, "new": null}}', "new_field"), ("a", 3, '{"v": {}}', "known"), ("a", 3, "[]", "known"), ("b", 3, "[2]", "known"),
]


def test_gate_holds_back_changed_types_and_survives_a_stop(spark, tmp_path):
    rows = documents(spark, [r[:3] for r in GATE_ROWS])
    landing, checkpoint, out, state = (str(tmp_path / n) for n in ("landing", "checkpoint", "out", "state"))
    sink = schema_gate.gate_sink(out, state)

    def stopped(batch, batch_id):
        sink(batch, batch_id)
        raise RuntimeError("stopped before the micro-batch was recorded")

    for b in (1, 2, 3):
        landed = rows.where(F.col("batch_no") == b)
        landed.union(landed.limit(1)).write.parquet(f"{landing}/part={b}")
        if b == 2:
            with pytest.raises(Exception, match="stopped before"):
                payload_streams.run_stream(spark, landing, payload_streams.PAYLOAD_SCHEMA, checkpoint, stopped)
        payload_streams.run_stream(spark, landing, payload_streams.PAYLOAD_SCHEMA, checkpoint, sink)
    found = {r["payload_id"]: r["status"] for r in schema_gate.read_judged(spark, out).collect()}
    assert [(i, found[i]) for i in sorted(found)] == list(enumerate(r[3] for r in GATE_ROWS))
    accepted = schema_gate.read_judged(spark, out, "accepted").count()
    assert accepted == sum(r[3] in schema_gate.ACCEPTED for r in GATE_ROWS)


def test_gate_agrees_with_merged_schemas(spark):
    docs = ["1", "[]", "[1, null]", '{"a": 1}', '{"a": []}', '{"a": [[]]}', '{"a": {"b": 1}}', '{"a": "x", "c": {}}', '{"c": {"d": 2.5}}', "null", "{}"]
    pairs = spark.createDataFrame([(i * 100 + j, d) for i, x in enumerate(docs) for j, y in enumerate(docs) for d in (x, y)], "pair long, doc string")
    merged = {r["pair"]: r["schema"] for r in json_schema_agg(pairs, "doc", ["pair"]).collect()}
    for i, x in enumerate(docs):
        for j, y in enumerate(docs):
            known, new = {}, {}
            for path, kind in document_nodes(x):
                known.setdefault(path, []).append(kind)
            for path, kind in document_nodes(y):
                new.setdefault(path, []).append(kind)
            status = schema_gate.compare([(p, k, known.get(p)) for p, k in new.items()])
            if merged[i * 101] == merged[i * 100 + j] and x not in ("null", "[]"):
                assert status == "known", (x, y)
            if status == "known" and y not in ("null", "[]") and "[]" not in y:
                assert merged[i * 101] == merged[i * 100 + j], (x, y)


def test_windows_of_batches_equal_their_own_schemas(spark, tmp_path):
    rows = documents(spark, [("a", b, d) for b, d in [(1, '{"x": 1}'), (2, '{"x": 2.5}'), (4, '{"y": []}'), (5, '{"x": "t"}'), (5, "bad"), (7, None)]] + [("b", 1, "[]")])
    found = {(r["producer"], r["first_batch"], r["last_batch"]): (r["n_docs"], r["schema"]) for r in payloads.schemas_by_batch_window(rows, str(tmp_path / "s")).collect()}
    expected = {}
    for first, mid, last in [(1, 2, 4), (2, 4, 5), (4, 5, 7)]:
        for r in json_schema_agg(rows.where(F.col("batch_no").isin(first, mid, last)), "doc", ["producer"]).collect():
            if r["n_docs"]:
                expected[r["producer"], first, last] = (r["n_docs"], r["schema"])
    assert found == expected and len(found) == 4


def test_only_empty_arrays_are_lost(spark):
    docs = ['{"a": 1, "s": "t", "o": {"k": [1]}}', '{"a": []}', '{"s": []}', '{"o": []}', '{"o": {"k": []}}', '{"a": null}', '{"m": [[], 1]}', '{"m": {"z": []}}', "{"]
    rows = documents(spark, [("a", 1, d) for d in docs] + [("b", 1, "[]"), ("c", 1, None)])
    assert {tuple(r) for r in payloads.parse_coverage_of(rows).collect()} == {("a", 8, 6, 0.75), ("b", 1, 1, 1.0)}
    assert losing_places([("$", "ARRAY"), ("$[]", "EMPTY_ARRAY"), ("$[]", "BIGINT"), ("$[]", "STRING")]) == []


def test_typed_tables_of_all_kinds_come_from_one_job(spark, tmp_path):
    rows = documents(spark, [("a b/c", 1, '{"k": 1}'), ("a b/c", 1, '{"k": null}'), ("n", 1, "[1, 2]"), ("t", 1, "5"), ("unknown", 1, "{}")])
    schemas = {"a b/c": "STRUCT<k: BIGINT>", "n": "ARRAY<BIGINT>", "t": "BIGINT"}
    folders = write_typed(rows, "producer", "doc", schemas, str(tmp_path / "typed"))
    found = {n: read_typed(rows, "producer", "doc", schemas, n, folders[n]) for n in schemas}
    assert found["n"].columns == ["payload_id", "batch_no", "received_at", "value"]
    assert sorted(str(r["value"]) for r in found["a b/c"].collect()) == ["Row(k=1)", "Row(k=None)"]
    assert [r["value"] for r in found["n"].collect()] == [[1, 2]] and [r["value"] for r in found["t"].collect()] == [5]


def test_stream_writes_the_tables_of_all_producers_together(spark, tmp_path):
    producers = [f"p {i}" for i in range(12)]
    schemas = dict.fromkeys(producers, "STRUCT<k: BIGINT>")
    rows = documents(spark, [(p, 1, f'{{"k": {i}}}') for i, p in enumerate(producers)] + [("new", 1, "{}"), ("p 0", 1, "{"), (None, 1, "1")])
    sink = payload_streams.typed_parse_sink(schemas, str(tmp_path))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    sink(rows, 0)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - jobs < len(producers)
    for _ in range(2):  # the second time is a replay
        sink(rows.where("producer = 'p 3'"), 1)
    found = {r["producer"]: r for r in payload_streams.typed_summary(spark, schemas, str(tmp_path)).collect()}
    assert {p: r["n_rows"] for p, r in found.items()} == dict.fromkeys(producers, 1) | {"p 3": 2}
    table = read_typed(rows, "producer", "doc", schemas, "p 3", found["p 3"]["path"])
    assert [(r["value"]["k"], r["_batch_id"]) for r in table.orderBy("_batch_id").collect()] == [(3, 0), (3, 1)]
    assert spark.read.parquet(f"{tmp_path}/_without_schema").count() == 2


def test_json_messages_fill_typed_columns(spark, tmp_path):
    from urllib.parse import quote_plus

    messages = [("q", {"a": 1, "b.c": "x"}), ("q", {"a": [], "b.c": None}), ("q", {"a": 2, "d": {"e": [1]}}), ("r", {"a": "t"}), ("r", [1]), ("r", {})]
    rows = [(i, q, None, "Action=SendMessage&MessageBody=" + quote_plus(f" {json.dumps(m)} ")) for i, (q, m) in enumerate(messages)]
    rows += [rows[0], (9, "r", None, None), (10, "r", None, "MessageBody=%zz"), (11, "s", None, "MessageBody=text")]
    df = spark.createDataFrame(rows, "request_id long, queue string, sent_at timestamp_ntz, body string")
    assert {tuple(r) for r in queue.parse_json_messages(df, str(tmp_path / "t")).collect()} == {
        ("q", "a", "BIGINT", 3, 2), ("q", "b.c", "STRING", 3, 1), ("q", "d", "STRUCT<e: ARRAY<BIGINT>>", 3, 1), ("r", "a", "STRING", 2, 1),
    }


def test_compaction_loses_no_row_when_it_stops(spark, tmp_path, monkeypatch):
    landing, store, schema = str(tmp_path / "landing"), str(tmp_path / "store"), "b int, x int, y string"
    for i in range(6):
        rows = [(i // 4, x, str(x)) for x in (1, 1, i)]
        df = spark.createDataFrame(rows, schema).coalesce(1)
        write_parquet(df if i % 2 else df.drop("y"), f"{landing}/batch={i // 4}/file {i}")
    spark.createDataFrame([(7, 0, "only")], schema).coalesce(1).write.parquet(f"{landing}/batch=7")

    def rows():
        return sorted(map(str, compaction.read_current(spark, landing, store, schema).collect()))

    before, write = rows(), compaction.write_parquet

    def stop_at_commit(df, path, **options):
        if "/commits/" in path:
            raise RuntimeError("stopped before the commit")
        write(df, path, **options)

    monkeypatch.setattr(compaction, "write_parquet", stop_at_commit)
    with pytest.raises(RuntimeError):
        compaction.compact(spark, landing, store, schema, "b")
    assert rows() == before and len(before) == 19
    monkeypatch.setattr(compaction, "write_parquet", write)
    assert compaction.compact(spark, landing, store, schema, "b") == 6
    assert rows() == before and len(compaction.current_files(spark, landing, store, schema)) == 3
    assert compaction.compact(spark, landing, store, schema, "b") == 0 and rows() == before
    spark.createDataFrame([(0, 5, None)], schema).coalesce(1).write.parquet(f"{landing}/late")
    assert compaction.compact(spark, landing, store, schema, "b") == 2 and len(rows()) == 20
