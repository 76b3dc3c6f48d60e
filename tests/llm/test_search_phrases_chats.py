"""Ranked search, collocations and reply trees against plain versions; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sparkshape.llm import phrases, ranked_search, reply_trees, words

CAPITALS = {i: i + 32 for i in range(65, 91)}


def some_texts(seed, n, vocabulary=60):
    draw = random.Random(seed)
    names = [f"w{i}" for i in range(vocabulary)] + ["Ärger", "ÄRGER", "naïve", "x2", "ＡＢ"]
    return [" ".join(draw.choice(names[: draw.randint(5, len(names))]) + draw.choice(["", "", ",", ".\n", "-"]) for _ in range(draw.randint(0, 80))) for _ in range(n)]


def plain_search(documents, queries, best):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(k, Counter(term.findall((t or "").translate(CAPITALS)))) for k, t in documents]
    counts = [(k, c) for k, c in counts if c]
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for key, text in queries:
        terms = set(term.findall((text or "").translate(CAPITALS))) & holders.keys()
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) for t in terms}
        scores = []
        for k, c in counts:
            m = 50 + 50 * c.total() * len(counts) // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            if score:
                scores.append((-score, k is None, k))
        found += [(key, i + 1, k, -s) for i, (s, _, k) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:best])]
    return found


def test_search_ranks_like_a_plain_scan(spark, monkeypatch):
    texts = some_texts(1, 300)
    texts += [texts[5]] * 8 + [None, "", "- . -", "w1 " * 3000, "w2"]
    documents = [(None if i == 307 else i, t, "x") for i, t in enumerate(texts)]
    queries = [(i, t) for i, t in enumerate(some_texts(2, 12))] + [(20, None), (21, "unseen"), (3, texts[5]), (None, "w1 W1 w2")]
    df = spark.createDataFrame(documents, "doc_id long, text string, m string").repartition(5)
    asked = spark.createDataFrame(queries, "item long, text string")
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 5)
    index = ranked_search.build_index(df)
    got = [tuple(r) for r in ranked_search.search(index, asked, "item", best=7).collect()]
    assert sorted(got, key=str) == sorted(plain_search([d[:2] for d in documents], queries, 7), key=str)
    empty = ranked_search.build_index(df.where("false"))
    assert ranked_search.search(empty, asked, "item").count() == 0
    assert ranked_search.search(index, asked.where("false"), "item").count() == 0


def test_strata_hold_every_posting(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_DOCUMENTS", 3)
    rows = [(50, 1, "a b", [2, 1]), (50, 2, "a", [5]), (50, 3, "a", [1]), (50, 4, "b", [1]), (90, 5, "a", [9])]
    m, key, terms, counts = zip(*rows)
    counts = words.packed(np.array([len(c) for c in counts]), np.concatenate(counts).astype(np.int32))
    batch = pa.RecordBatch.from_arrays([pa.array(m), pa.array(key), pa.array(terms), counts], ["m", "key", "terms", "counts"])
    (out,) = ranked_search.build_strata(iter([batch]))
    assert out.column(0).to_pylist() == [50, 50, 90] and out.column(2).to_pylist() == ["a b", "b", "a"]
    found = [[x.tolist() for x in words.unpacked(out.column(i), t)] for i, t in ((1, np.int64), (3, np.int32), (4, np.int32), (5, np.int32))]
    assert found == [
        [[3, 1, 1], [1, 2, 3, 4, 5]],
        [[2, 1, 1], [3, 1, 1, 1]],
        [[4, 1, 1], [5, 2, 1, 1, 1, 9]],
        [[4, 1, 1], [1, 0, 2, 0, 0, 0]],
    ]


def plain_collocations(rows, least, best):
    counts, totals = {}, Counter()
    for group, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            piece = [w for w in re.split("[ \t]+", piece) if w]
            totals[group or "und"] += len(piece)
            for k in range(1, 6):
                counts.setdefault(group or "und", Counter()).update(tuple(piece[i : i + k]) for i in range(len(piece) - k + 1))
    found = []
    for group, count in counts.items():
        long = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= long[p[i : i + k]]}
        ranked = []
        for p, a in long.items():
            if p not in inner:
                score, k = min((1000 * a * totals[group] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(group, i + 1, p.decode(), -a, x, y, totals[group], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:best])]
    return found


def test_collocations_equal_counting_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 500)
    texts = some_texts(3, 150, 12) + ["Green Tea, green tea\tgreen tea"] * 9 + ["one two three four five six"] * 6 + ["no no no no no"] * 3
    rows = [(["en", "fr", None][i % 3], t) for i, t in enumerate(texts)] + [("en", None), (None, ""), ("fr", "word " * 2000), ("de", "few words")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(6)
    got = [tuple(r) for r in phrases.collocations(df, "lang", least=4, best=60).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 4, 60))
    assert phrases.collocations(df.where("false"), "lang").count() == 0


def test_intervals_count_every_phrase():
    draw = np.random.default_rng(5)
    text = np.append(draw.integers(0, 5, 600), 0)
    found = {}
    for phrase, n, before, after in phrases.text_phrases(text):
        found |= {tuple(p): (int(c), int(b), int(a)) for *p, c, b, a in zip(*phrase, n, before, after)}
    expected = {}
    padded = [0, *text.tolist(), 0]
    for k in range(2, 6):
        for i in range(1, len(padded) - k):
            if 0 not in (p := padded[i : i + k]):
                expected.setdefault(tuple(p), []).append((padded[i - 1], padded[i + k]))
    assert found.keys() == expected.keys()
    for p, sides in expected.items():
        lone = [s.pop() if len(s := set(side)) == 1 and len(p) < 5 else 0 for side in zip(*sides)]
        assert found[p] == (len(sides), *lone)


def test_shards_are_bounded_and_keep_all_words(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 40)
    texts = ["a b, c " * 5] * 9 + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array([f"g{i % 2}" for i in range(11)]), pa.array(texts)], ["grp", "text"])
    rows = [r for b in phrases.make_shards(iter([batch])) for r in b.to_pylist()]
    assert len(rows) > 3 and sum(sum(r["counts"]) for r in rows) == 9 * 15
    assert all(len(r["ids"]) // 4 <= 80 for r in rows)


def test_words_are_counted_in_one_packed_row_for_each_shard_and_bucket(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 60)
    texts = [f"tea{i % 7} milk tea{i % 3} rare{i} " * 2 for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array([f"g{i % 2}" for i in range(40)]), pa.array(texts)], ["grp", "text"])
    shards = pa.Table.from_batches(phrases.make_shards(iter([batch])))
    shards = shards.append_column("shard", pa.array(range(len(shards)))).select(["shard", "grp", "words", "counts"])
    split = pa.Table.from_batches(phrases.split_words(iter(shards.to_batches()), 3))
    assert len(shards) > 3 and len(split) == 3 * len(shards)
    expected, found, numbers = Counter(), {}, {}
    for i, text in enumerate(texts):
        expected.update((f"g{i % 2}", w) for w in text.split())
    rows = [r for b in range(3) for r in phrases.common_words(split.filter(pc.equal(split["bucket"], b)), 5, 3).to_pylist()]
    for r in (r for r in rows if r["shard"] is None):
        found |= {(r["grp"], w): n for w, n in zip(r["words"], r["counts"])}
        numbers |= {n: (r["grp"], w) for w, n in zip(r["words"], r["numbers"])}
    assert found == {w: n for w, n in expected.items() if n >= 5} and len(numbers) == len(found) and min(numbers) > 0
    for r in (r for r in rows if r["shard"] is not None):
        shard = shards.slice(r["shard"], 1).to_pylist()[0]
        for place, number in np.frombuffer(r["known"], np.int32).reshape(2, -1).T.tolist():
            assert numbers[number] == (shard["grp"], shard["words"][place])


def test_words_are_read_in_chunks(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 7)
    text = b"one  two three seventeen-letters x " * 3 + b"end"
    assert [w for ws in words.words_of(text) for w in ws] == text.split()


@pytest.mark.parametrize("text", ["", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "a<", "|b", "<\\\\|<||>", "\n\n", "plain \\ text"])
def test_turns_are_read_back(text):
    turns = [("user", text), ("assistant", text), (text, "x"), ("assistant", "last")]
    formatted, starts, ends = reply_trees.format_turns(*zip(*turns))
    assert reply_trees.read_turns(formatted) == turns
    assert [reply_trees.unescape(formatted[a:b]) for a, b in zip(starts, ends)] == [text, "last"]
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 4


def test_best_branches_become_conversations(spark):
    # (tree, message, parent, role, text, score, extra column with a clashing name)
    rows = [
        (1, 1, None, "user", "question", 0.0), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", "good", 5.0),
        (1, 4, 3, "user", "thanks", None), (1, 5, 3, "user", "why", 2.0), (1, 6, 2, "user", "hm", 1.0),
        (2, 1, 99, "user", None, 0.0), (None, 7, None, None, "alone", 0.0),
        (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (3, 3, 2, "user", "behind it", 0.0),
    ] + [(4, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(150)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "t long, m long, p long, role string, text string, s double, tree int").repartition(7)
    made = reply_trees.format_trees(df, "t", "m", "p", score="s", branches=2).collect()
    found = {(r["tree"], r["rank"]): [t for _, t in reply_trees.read_turns(r["formatted"])] for r in made}
    assert found == {
        (1, 1): ["question", "good", "why"], (1, 2): ["question", "good", "thanks"],
        (2, 1): [""], (None, 1): ["alone"], (4, 1): [str(i) for i in range(150)],
    }
    assert reply_trees.format_trees(df.where("false"), "t", "m", "p").count() == 0


def test_numbered_turns_answer_the_one_before(spark):
    rows = [(1, 3, "user", "c"), (1, 0, "system", "a"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 5, "assistant", "z")]
    df = reply_trees.reply_to_previous(spark.createDataFrame(rows, "conv long, turn long, role string, text string"), "conv", "turn")
    made = reply_trees.audit(reply_trees.format_trees(df, "conv", "turn", "parent")).collect()
    expected = {c: reply_trees.read_back(*reply_trees.format_turns(*zip(*t))) for c, t in {1: [("system", "a"), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("assistant", "z")]}.items()}
    assert {r["tree"]: tuple(r)[2:] for r in made} == expected
