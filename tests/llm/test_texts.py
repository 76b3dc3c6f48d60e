"""Tokens, packing, languages, quality, rules and licences on small tables; all texts are made up for the tests."""

import os
import random
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkshape.llm import languages, licenses, packing, quality, rules, tokens
from sparkshape.llm.license_texts import MIT_GRANT, TEXTS, WARRANTY

ODD_TEXTS = [
    None, "", " ", "  x", "\n\n", "it's 's 'll''s \n's", "<|endoftext|> a<|endoftext|>", "日本語 ½ ١٢　é\x85z", "a" * 5000,
    "..!!  \t x\r\n", "x" * 47 + " " + "xy" * 30, "same", "same",
]
ROWS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, lang="en"):
    """A table of documents with one more column, whose name some results use too."""
    return spark.createDataFrame([(i, t, lang, None, 0, "x") for i, t in enumerate(texts)], ROWS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizers_library(tokenizer):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choices("ab 'stll\n\t.1²é日\xa0!", k=draw.randint(1, 80))) for _ in range(800)]
    pairs = tokens.byte_pairs(tokens.read_tokenizer())
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_documents_decode_to_their_text(spark):
    df = documents(spark, ODD_TEXTS)
    encoded = tokens.encode_documents(df, tokens.read_tokenizer(), ["doc_id", "score"])
    decoded = tokens.decode_documents(encoded, tokens.read_tokenizer(), ["doc_id"])
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    draw = random.Random(2)
    texts = ODD_TEXTS + ["word " * draw.randint(1, 90) for _ in range(300)]
    pieces = packing.token_pieces(documents(spark, texts), tokens.read_tokenizer(), ["doc_id"], capacity=64)
    rows = packing.pack(pieces, capacity=64, group_pieces=40).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        parts = sorted(by_document[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["token_ids"]) for r in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 64 for r in parts[1:])
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    least = sum(r["length"] for r in rows) / 64
    assert least <= len(by_sequence) <= 1.03 * least + 2
    assert packing.pack(pieces.where("false")).count() == 0


def test_no_packing_undercuts_the_bound():
    draw = np.random.default_rng(1)
    for _ in range(200):
        lengths = draw.integers(1, 65, draw.integers(1, 40))
        assert packing.sequences_needed(lengths, 64) <= packing.best_fit_decreasing(lengths, 64)[2]
    assert packing.sequences_needed(np.array([33, 33, 33]), 64) == 3


def sentences(words, n, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words.split(), k=30)) for _ in range(n)]


def test_languages_on_held_out_texts(spark):
    english, german = "the of and water house through with", "der und nicht haus durch wasser schön"
    texts = sentences(english, 60, 1) + sentences(german, 60, 2)
    model = languages.train(texts, ["en"] * 60 + ["de"] * 60)
    df = documents(spark, [*sentences(english, 5, 3), *sentences(german, 5, 4), None, "12 !"])
    found = {r["doc_id"]: r for r in languages.identify(df.drop("score"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(12)] == ["en"] * 5 + ["de"] * 5 + ["und"] * 2
    assert [found[i]["accepted"] for i in range(12)] == [True] * 10 + [False] * 2
    assert languages.train([], []).predict("text") == ("und", 0.0, False)


def test_texts_in_a_language_not_learned_are_rejected():
    words = {
        "en": "the of and water house through with which should brother thing",
        "de": "der und nicht haus durch wasser schön zwischen straße auch",
        "fi": "yksi kaksi talo vesi hyvää päivää kiitos mutta myös joka",
    }
    texts = {language: sentences(w, 80, i) for i, (language, w) in enumerate(words.items())}
    for left_out in words:
        learned = [x for x in words if x != left_out]
        model = languages.train([t for x in learned for t in texts[x][:60]], [x for x in learned for _ in range(60)])
        assert not any(model.predict(t)[2] for t in texts[left_out])
        assert all(model.predict(t)[2] for x in learned for t in texts[x][60:])


def test_quality_tells_shouted_and_repeated_lines(spark):
    good = [". ".join(sentences("some plain words that make a line of text", 3, i)) + "." for i in range(60)]
    bad = [t.upper().replace(" ", "!! ") if i % 2 else "spam " * 40 for i, t in enumerate(good)]
    model = quality.train(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    df = documents(spark, [*good[40:], *bad[40:], None, ""]).drop("score")
    found = {r["doc_id"]: r for r in quality.score_quality(df, model).collect()}
    assert [found[i]["predicted"] for i in range(40)] == [1] * 20 + [0] * 20
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[40]["score"] == found[41]["score"]
    assert quality.train(good, [1] * 60) is None


def test_forward_backward_equals_all_labellings():
    lines = quality.Lines(["One plain line.\nTWO!! LOUD!!\nthird line here\nx x x x", "single", None])
    draw = np.random.default_rng(0)
    model = quality.LineField(draw.normal(size=lines.features.shape[1]), draw.normal(size=(2, 2)))
    got, _ = model.marginals(lines)
    local = lines.features @ model.weights
    for start, count in zip(lines.starts, lines.counts):
        total, good = 0.0, np.zeros(count)
        for labels in np.ndindex(*[2] * count):
            steps = sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))
            weight = np.exp(steps + sum(local[start + i] for i, y in enumerate(labels) if y))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(got[start : start + count], good / total)


def test_rules_remove_lines_shared_by_a_host(spark):
    draw = random.Random(8)
    words = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(40)]
    texts = [f"Home | About\n{w}" for w in words] + ["Home | About\n" * 60 + words[0]] + [words[0]] * 45 + [None, "a b c " * 50]
    found = {r["doc_id"]: r for r in rules.apply_rules(documents(spark, texts), ["doc_id"]).collect()}
    assert all(found[i]["kept"] and found[i]["removed_words"] == 3 for i in range(40))
    assert not found[40]["kept"]
    assert all(found[i]["kept"] for i in range(41, 86))  # copies of one document are no shared lines
    assert found[86]["base_failed"] and found[87]["base_failed"]
    kept = rules.keep_by_rules(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {r["text"] for r in kept.where("doc_id < 40").collect()} == set(words)


def made_up_lines(seed, n, length):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(length)) for _ in range(n)]


def test_edited_copies_keep_their_lines(spark):
    lines = made_up_lines(1, 6, 20)
    texts = ["\n".join(f"{x} edit {'abcdefgh'[i % 8] * (i // 8 + 1)}" if i % 6 == j else x for j, x in enumerate(lines)) for i in range(300)]
    found = rules.apply_rules(documents(spark, texts), ["doc_id"])
    assert found.where("kept and removed_words = 0").count() == 300


def test_pages_that_are_mostly_menu_fail(spark):
    menu = made_up_lines(2, 9, 8)
    texts = ["\n".join([*menu, own]) for own in made_up_lines(3, 100, 20)]
    found = rules.apply_rules(documents(spark, texts), ["doc_id"])
    assert found.where("not kept and removed_words = 72").count() == 100


def test_words_in_repeated_windows():
    count = lambda text: rules.words_in_repeated_windows(text.encode().split())
    assert count("a b c d a b c") == 6 and count("a a a a") == 4 and count("a b c d e") == 0 and count("") == 0


def test_licences_by_canonical_text(spark):
    other = (MIT_GRANT + WARRANTY).lower().replace("sublicense", "sub-licence")
    texts = ["Copyright (c) 2020 A. Person\n\n" + other, "Text.\nReleased under the  MIT licence\n\nmore", None, "", "MIT", other + " but"]
    found = {r["doc_id"]: r for r in licenses.find_licenses(documents(spark, texts), "doc_id").collect()}
    assert [found[i]["license_id"] for i in range(6)] == ["MIT", None, None, None, None, None]
    assert found[1]["notices"] == ["MIT"] and found[2]["text_digest"] is None and found[4]["notices"] == []


def test_licences_at_any_line_width(spark):
    known = [(i, "\n\n".join(textwrap.fill(p, width) for p in t.split("\n\n"))) for i, t in TEXTS for width in (40, 57, 72, 78, 79, 80, 100)]
    statements = ["Copyright (c) 2020 A. Person", "Copyright 2019-2021 A. Person", "Copyright A. Person 2020", "(c) 2020 A. Person", "© A. Person"]
    texts = [f"{statements[i % 5]}\n\n{t}" for i, (_, t) in enumerate(known)]
    found = {r["doc_id"]: r["license_id"] for r in licenses.find_licenses(documents(spark, texts), "doc_id").collect()}
    assert [found[i] for i in range(len(known))] == [i for i, _ in known]


def test_long_licences_and_their_notices(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "known_licenses")
    names = sorted(os.listdir(folder))
    texts = [open(os.path.join(folder, n), encoding="utf-8").read() for n in names]
    apache, gpl = texts[names.index("Apache-2.0.txt")], texts[names.index("GPL-3.0-only.txt")]
    texts.append(apache[: apache.index("APPENDIX")])
    notices = [apache[apache.index("   Licensed under the Apache") :], gpl[gpl.index("    This program is free software") :][:900]]
    for width in (50, 76):
        for notice in notices:
            lines = [x for p in notice.split("\n\n") for x in [*textwrap.wrap(p, width), ""]]
            texts.append("# Copyright 2020 A. Person\n#\n" + "\n".join(f"# {x}".rstrip() for x in lines) + "\nimport this")
    found = {r["doc_id"]: r for r in licenses.find_licenses(documents(spark, texts), "doc_id").collect()}
    assert [found[i]["license_id"] for i in range(len(names) + 1)] == [*[n.removesuffix(".txt") for n in names], "Apache-2.0"]
    assert [found[len(names) + 1 + i]["notices"] for i in range(4)] == [["Apache-2.0"], ["GPL-3.0-or-later"]] * 2


def test_rejected_rows_stay_out_whatever_their_id(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(None, good), (None, "short"), (7, good + " end"), (7, "too short"), (8, None)]
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = rules.keep_by_rules(df).collect()
    assert sorted(r["text"] for r in kept) == sorted([good, good + " end"])
    assert all(r["n_chars"] == len(r["text"]) for r in kept)


def test_digests_equal_those_of_the_ids_and_long_words_are_quick(spark):
    import time
    from hashlib import sha256

    spec = tokens.read_tokenizer()
    pairs = tokens.byte_pairs(spec)
    texts = ["Some text, with 12 words.", None, "", "深度学习" * 50, "naïve 😀"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r[0]: tuple(r)[1:] for r in tokens.digest_tokens(df, spec, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        ids = np.frombuffer(next(pairs.encode([text])), "<u4").tolist()
        assert found[i] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
    start = time.perf_counter()
    list(pairs.encode(["深度学习" * 100 + str(i) for i in range(300)]))
    assert time.perf_counter() - start < 5  # 1,200 bytes a word
