"""Near copies, fingerprints, context trees, archives and the pipeline; all texts are made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from sparkshape.llm import archives, context_trees, fingerprints, near_copies
from sparkshape.llm.neighbours import with_next


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randint(0, 9999)}" for _ in range(n)]


def edited(text, places):
    out = text.split()
    for i in places:
        out[i] = "changed"
    return " ".join(out)


def test_near_copies_form_classes(spark):
    base = [" ".join(words(i, 300)) for i in range(6)]
    texts = base + [base[0], base[0].upper(), edited(base[0], [10]), edited(base[0], [200, 250]), edited(base[1], range(0, 300, 9))]
    texts += [None, "", "short text", "short text"] + [edited(base[2], [i]) for i in range(0, 290, 7)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_classes(df).collect()}
    assert [found[i] for i in range(15)] == [0, 1, 2, 3, 4, 5, 0, 0, 0, 0, 10, 11, 11, 13, 13]
    assert {found[i] for i in range(15, len(texts))} == {2}
    assert near_copies.near_classes(df.where("false")).count() == 0


def test_copies_meet_in_their_original(spark):
    base = words(7, 100)
    texts = [edited(" ".join(base), [i % 46 + 2, 52 + i * 7 % 46]) for i in range(160)]
    texts[80] = " ".join(base)
    template = words(8, 100)
    texts += [" ".join(template + words(100 + i, 18)) for i in range(90)]
    texts.append(" ".join(template + words(130, 18)[:-1] + ["changed"]))
    groups = [near_copies.word_groups(t) for t in texts]
    assert all(near_copies.aligned_similarity(groups[80], g) for g in groups[:160])
    assert not near_copies.aligned_similarity(groups[0], groups[20])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_copies.near_classes(df).collect()}
    assert found == {i: 0 if i < 160 else 190 if i == 250 else i for i in range(251)}


def test_near_texts_share_a_first_group():
    draw = np.random.default_rng(4)
    counts = draw.integers(0, 5, 1 << near_copies.COUNTER_BITS)
    for _ in range(300):
        long = draw.integers(0, 2**63, draw.integers(1, 60)).astype(np.uint64)
        short = long[np.sort(draw.permutation(len(long))[: draw.integers(1, len(long) + 1)])]
        if near_copies.aligned_similarity(long, short):
            (firsts, _), (others, leads) = (near_copies.first_groups(x, counts) for x in (long, short))
            assert set(firsts) & set(others[leads])


def test_profiles_rule_out_no_near_pair():
    texts = [" ".join(words(i, 60 + i)) for i in range(40)]
    texts += [edited(t, [i % 50]) for i, t in enumerate(texts)] + ["same " * 90_000, "same " * 80_000]
    groups = [near_copies.word_groups(t) for t in texts]
    near = {(i, j) for j in range(len(texts)) for i in range(j) if near_copies.aligned_similarity(groups[i], groups[j])}
    rows = [(7, i, i, *near_copies.profile(t), i % 3) for i, t in enumerate(texts)]
    table = pd.DataFrame(rows, columns=["value", "id", "class", "size", "profile", "part"])
    blocks = [table[table["part"].isin([x, y])].assign(low=x, high=y) for x in range(3) for y in range(x, 3)]
    found = [tuple(p) for b in blocks for p in near_copies.close_pairs(b).itertuples(index=False)]
    assert len(near) == 41 and near <= set(found)
    assert len(found) == len(set(found)) < 60


def test_texts_that_share_a_passage_leave_no_pairs(spark):
    passage = words(9, 40)
    texts = spark.createDataFrame([(i, " ".join(passage + words(200 + i, 60))) for i in range(200)], "id long, text string")
    members = texts.selectExpr("id", "1L AS value", "id AS class")
    assert near_copies.with_partners(texts).isEmpty()
    assert near_copies.open_pairs(members, texts).isEmpty()


def test_groups_found_in_one_text_are_not_compared(spark, monkeypatch):
    passage = words(9, 40)
    texts = [" ".join(passage + words(200 + i, 60)) for i in range(200)]
    texts.append(edited(texts[7], [95]))
    tables = []
    stored = near_copies.stored
    monkeypatch.setattr(near_copies, "stored", lambda df, name: tables.append(stored(df, name)) or tables[-1])
    found = near_copies.with_partners(spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3))
    assert {r["id"] for r in found.collect()} == {7, 200}
    assert 2 <= tables[0].count() < 100


def test_one_row_stays_of_each_class_without_keys(spark):
    a, b, c = (" ".join(words(i, 80)) for i in range(3))
    rows = [(None, a), (5, a), (4, edited(a, [3])), (None, b), (7, c), (7, c), (8, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.keep_one_of_each(df).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(4, rows[2][1]), (None, b), (7, c), (8, None)], key=str)


def test_alignment_equals_plain_subsequence():
    draw = np.random.default_rng(3)
    for _ in range(200):
        a = draw.integers(0, 9, draw.integers(1, 40)).astype(np.uint64)
        b = np.delete(a, draw.integers(0, len(a), 2)) if len(a) > 3 else a
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        plain = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        assert near_copies.aligned_similarity(a, b) == (plain if plain >= 0.8 else 0.0)


def test_next_row_in_key_order(spark):
    keys = random.Random(1).sample(range(1000), 60)
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, t string").repartition(5)
    found = {r["k"]: r["next_t"] for r in with_next(df, "k", ["t"]).collect()}
    ordered = sorted(keys)
    assert found == {k: f"t{n}" for k, n in zip(ordered, ordered[1:] + ordered[:1])}
    assert with_next(df.where("false"), "k", ["t"]).count() == 0


def test_fingerprints_recover_differing_paragraphs(spark):
    paragraphs = lambda t: set(re.findall(fingerprints.PARAGRAPH, t or ""))
    long = "\n".join(f"line {i}" for i in range(400))
    pairs = [
        ("a\nb\nc", "a\nb\nd"), (None, ""), ("same", "same"), (long, long.replace("line 7", "other")), (long, "a"),
        (long, long.replace("line", "word")), ("x\nx", "x"), (None, long),
    ]
    df = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "i int, old string, new string, likeness string")
    for r in fingerprints.compare_versions(df.drop("likeness"), "old", "new").collect():
        a, b = paragraphs(r["old"]), paragraphs(r["new"])
        assert r["n_differing"] == len(a ^ b)
        assert math.isclose(r["likeness"], len(a & b) / len(a | b) if a | b else 1.0)
        assert (r["old_fingerprint"] == r["new_fingerprint"]) == (a == b)


def test_half_of_a_short_text_is_found_again(spark):
    whole = " ".join(words(1, 60))
    sentences = ". ".join(" ".join(words(i, 8)) for i in range(6))
    rows = [(i, t, t[: len(t) // 2] + "other words " * 12) for i, t in enumerate([whole, sentences])]
    found = fingerprints.compare_versions(spark.createDataFrame(rows, "i int, old string, new string"), "old", "new")
    assert all(0 < r["likeness"] < 1 for r in found.collect())


def test_bytes_after_any_context_have_total_probability_one():
    data = [b"abracadabra", b"abba", b""]
    groups, counts, _ = context_trees.part_counts(data, [True, True, True])
    context = int(groups[3]) >> 8 << 8
    every = np.array([context | b for b in range(256)], np.uint64)
    keys, numbers = context_trees.summed(np.append(groups, every), np.append(counts, np.zeros(256, np.int64)))
    tree = context_trees.Subtree(keys, numbers)
    top = context_trees.Prediction(np.zeros((256, 256)), np.ones((256, 256)), np.full((256, 256), 0.5))
    scores = tree.score(top)[np.searchsorted(keys, every)]
    assert math.isclose((10**scores).sum(), 1, rel_tol=1e-9)


def test_context_trees_score_all_texts(spark):
    texts = ["the cat sat on the mat"] * 30 + [None, "", "zq xj kv"] + ["the cat sat"]
    rows = [(i, t, i < 30) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    found = {r["doc_id"]: r for r in context_trees.score_texts(df, "doc_id", "learns").collect()}
    assert len(found) == len(texts) and found[0]["train_tokens"] == 30 * 7
    assert found[30]["n_tokens"] == 1 and found[30]["score"] == found[31]["score"]
    assert found[33]["score"] > found[32]["score"] and (found[32]["n_tokens"], found[32]["n_known"]) == (4, 1)
    count = {"the": 60, "cat": 30, "sat": 30, "": 30}
    base = sum(math.log10((c + 0.1) / (210 + 0.1 * 7)) for c in count.values())
    assert math.isclose(found[33]["base_score"], base)


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 37 % 4000)) for i in range(500)], "id long, url string, html string")
    records = archives.page_records(pages, "id", "url", "html", "2026-01-01T00:00:00Z")
    first = archives.record_digests(records, "id", 3)
    second = first.where("id <> 17").withColumn("digest", F.when(F.col("id") == 33, "damaged").otherwise(F.col("digest")))
    found = archives.audit_replicas(first.drop("id"), second.drop("id")).collect()
    places = {r["id"]: (r["file"], r["offset"]) for r in first.collect()}
    assert {(r["file"], r["offset"], r["fault"]) for r in found} == {(*places[17], "missing"), (*places[33], "changed")}
    assert archives.audit_replicas(first, first).count() == 0
    assert archives.audit_replicas(first.where("false"), first.where("false")).count() == 0


def test_archives_read_back_from_files(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "<p>é</p>"), (2, "http://a/", None)], "id long, url string, html string")
    records = [bytes(r["record"]) for r in archives.page_records(pages, "id", "url", "html", "2026-01-01T00:00:00Z").collect()]
    (tmp_path / "a.warc").write_bytes(b"".join(records) + b"rest")
    found = archives.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r["digest"] for r in found] == [hashlib.sha256(x).hexdigest() for x in [*records, b"rest"]]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    english = "the of and water house through with river stone green paper under cloud winter table".split()
    rows = [(i, " ".join(random.Random(i).choices(english, k=80)), "en", "h", 0) for i in range(60)]
    rows += [(60, rows[0][1], "en", "h", 0), (61, None, None, None, None), (62, "12 34", "en", None, 0), (63, "the " * 90, "en", "h", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(60))
