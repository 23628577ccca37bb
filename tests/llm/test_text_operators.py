"""Operators on single texts: fingerprints, licenses, toxicity, quality rules and languages."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlight.llm import buffers, fingerprints, language_id, licenses, quality_rules, toxicity
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, found string"

# Made up for these tests: blank, repeated and odd texts.
ODD_TEXTS = [
    (1, "The MIT license, and the mit\nLicense; the general public license."),
    (2, None),
    (3, ""),
    (4, " \n\t\n"),
    (5, "word " * 3000),
    (6, "one two three\none two three\n\none two three"),
    (6, "one two three\none two three\n\none two three"),
    (None, "no id here | # $ %"),
    (9, "Ünïcödé 漢字 😀 licence\x00MIT-LICENSE"),
    (10, "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "en", None, 1, 0.5, "x") for i, t in ODD_TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_a_language_takes_little_memory():
    letters = np.random.default_rng(0).integers(97, 123, (12, 60, 500), np.uint8)
    model = language_id.build({str(k): [t.tobytes().decode() for t in texts] for k, texts in enumerate(letters)})
    assert sum(part.nbytes for part in (model.base, model.owner, model.to)) < 12 * 1_000_000


def test_fingerprint_is_a_sum_over_paragraphs(spark):
    rows = [("a b c\nd e f", "d e f\na b c", "a b c", "d e f", "a b c\nd e g")]
    df = spark.createDataFrame(rows, "x string, swapped string, a string, b string, other string")
    fp = fingerprints.fingerprint
    r = df.select(
        (fp(F.col("x")) == fp(F.col("swapped"))).alias("order"),
        (fp(F.col("x")) == fingerprints.combine(fp(F.col("a")), fp(F.col("b")))).alias("sum"),
        (fp(F.col("a")) == fingerprints.remove(fp(F.col("x")), fp(F.col("b")))).alias("rest"),
        (fp(F.col("x")) == fp(F.col("other"))).alias("other"),
        fingerprints.likeness(fp(F.col("x")), fp(F.col("swapped"))).alias("same"),
    ).first()
    assert (r["order"], r["sum"], r["rest"], r["other"], r["same"]) == (True, True, True, False, 1.0)


def test_edited_fingerprints_match_a_plain_version(spark):
    import hashlib

    texts = {i: "".join(chr(97 + (i * k) % 26) for k in range(i % 37)) for i in range(0, 5000, 2)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(df).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, j in zip(ids, ids[1:] + ids[:1]):
        cut = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - cut] + texts[j][:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(texts[i])


def test_fingerprints_of_odd_rows(odd, empty):
    rows = fingerprints.edited_fingerprints(odd).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_license_places(odd, empty):
    phrases = {"mit license", "apache license", "general public license"}
    got = licenses.license_labels(odd).collect()
    assert len(got) == len(ODD_TEXTS) and licenses.license_labels(empty).count() == 0
    plain = []
    for _, text in ODD_TEXTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        spans = ((i, i + n) for n in (2, 3) for i in range(len(words) - n + 1))
        plain.append((len(words), [i for i, end in spans if " ".join(words[i:end]) in phrases]))
    key = [(n, len(p), min(p, default=None), max(p, default=None)) for n, p in plain]
    assert collections.Counter(key) == collections.Counter(
        (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) for r in got
    )


def test_license_blocks_match_every_window(spark):
    rng = np.random.default_rng(3)
    template = licenses.Template("t", "alpha beta gamma delta epsilon", 0.6)
    names = [*template.text.split(), "x", "y", "z", "w", "v"]
    texts = [" ".join(rng.choice(names, rng.integers(0, 30))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in licenses.find_blocks(df, [template]).collect():
        words, tokens = r["text"].split(), set(template.text.split())
        starts = range(max(len(words) - 4, 1))
        want = {s for s in starts if len(tokens & set(words[s : s + 5])) >= 3}
        assert {b["start"] for b in r["found"]} == want


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
    )


def test_quality_statistics(odd, empty):
    got = [tuple(r)[1:6] for r in quality_rules.text_statistics(odd).collect()]
    assert collections.Counter(got) == collections.Counter(plain_statistics(t) for _, t in ODD_TEXTS)
    assert quality_rules.text_statistics(empty).count() == 0


def test_quality_rules_separate_planted_classes():
    rng = np.random.default_rng(0)
    x = {"a": rng.random(900), "b": rng.random(900)}
    bad = (x["a"] > 0.8) | ((x["b"] < 0.3) & (x["a"] < 0.5))
    rules = quality_rules.learn_rules(x, bad)
    found = np.any([quality_rules.covered(r, x) for r in rules], 0)
    assert (found == bad).mean() > 0.93


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_trie_matches_edit_distance():
    rng = np.random.default_rng(1)
    terms = [toxicity.Term(t, False, w) for t, w in [("abcab", 4.0), ("bacca", 3.0), ("cab", 2.0), ("aaaaaa", 1.0)]]
    trie = toxicity.FuzzyTrie([*terms, toxicity.Term("bbbb", True, 5.0)])
    for _ in range(4000):
        word = "".join(rng.choice(list("abc"), rng.integers(0, 9)))
        want = max([t.weight for t in terms if t.text == word]
                   + [t.weight * toxicity.MISSPELLED for t in terms if len(t.text) >= 5 and distance(word, t.text) == 1]
                   + [5.0 * word.startswith("bbbb"), 0.0])
        assert trie.match(word) == pytest.approx(want), word


def test_quotation_counts_less(spark):
    # Made-up insults of an invented word.
    texts = ["you are a grumblewort", 'the word "grumblewort" is an insult', "you are a grumblewrt", "a calm day", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity(df, [toxicity.Term("grumblewort", False, 6.0)], -3.0).collect()}
    assert score[0] > score[2] > 0.5 > score[1] > score[3] == score[4] == score[5]


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts: a fifth of them insult with one of many forms of an invented word."""
    rng = np.random.default_rng(8)
    endings = ["", "s", "ish", "ing", "ed", "er", "ly", "ers", "ness", "y"]
    rows = []
    for i in range(300):
        text = " ".join(f"w{n}" for n in rng.integers(0, 900, 30))
        rows.append((i, text + (f" grumblewort{endings[i // 5 % 10]}" if i % 5 == 0 else ""), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_misspelled_forms_of_a_stem_are_found(spark, insults):
    terms, prior = toxicity.learn_terms(insults.drop("toxic"), insults.drop("text"), F.lit(True))
    assert any(t.stem for t in terms)
    texts = ["you grumblewort", "you grumblewortling", "you grmblewort", "you gurmbleworts", "you grublewortish", "a calm day"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(df, terms, prior).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [True, True, True, False, True, False]


def test_toxic_rows_go_by_their_own_text(spark, insults):
    # Made up: a toxic text without an id, and a toxic and a clean one that share theirs.
    odd = [(None, "you grumblewort"), (None, "a calm day"), (9000, "you grumblewort"), (9000, "a calm day"), (9001, None)]
    docs = insults.drop("toxic").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string"))
    kept = toxicity.drop_toxic(docs, insults.drop("text"))
    assert kept.columns == docs.columns and kept.count() == 240 + 3
    rest = {tuple(r) for r in kept.where("doc_id is null or doc_id >= 9000").collect()}
    assert rest == {(None, "a calm day"), (9000, "a calm day"), (9001, None)}


def test_terms_beside_marks_and_in_capitals_are_found(spark):
    # Made-up terms beside marks of other scripts.
    texts = [
        "a clean text", "you grumblewort", "grumblewort—really", "well…grumblewort", "Видно: БРЮЗГА", "“grumblewort”", "he said «grumblewort» today",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    terms = [toxicity.Term("grumblewort", False, 6.0), toxicity.Term("брюзга", False, 6.0)]
    clean, *scores = [r["score"] for r in toxicity.toxicity(docs, terms, -3.0).orderBy("doc_id").collect()]
    assert len({round(s, 6) for s in scores[:4]}) == 1 and scores[0] > 0.9
    assert all(clean < s < 0.5 for s in scores[4:])


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    rows = toxicity.document_toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = {(r["toxic"], r["predicted"]): r["count"] for r in rows.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] > 0.8 * (found[1, 1] + found.get((1, 0), 0))
    assert found[0, 0] > 0.97 * (found[0, 0] + found.get((0, 1), 0))


def test_suffix_automaton_reads_exactly_the_pieces():
    text = b"abcabcaabbcc"
    moves = language_id.suffix_automaton(text)

    def reads(piece):
        state = 0
        for c in piece:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    rng = np.random.default_rng(2)
    for _ in range(2000):
        piece = bytes(rng.choice(list(b"abc"), rng.integers(1, 7)).tolist())
        assert reads(piece) == (piece in text)


def test_phrases_are_longest_matches():
    model = language_id.build({"x": ["abcabd abe"] * 4, "y": ["ddc bba"] * 4})
    data = np.frombuffer(b"abcabeq ddc", np.uint8)
    learned, count, at = b"abcabd abe\nabcabd abe\nabcabd abe", 0, 0
    text = data.tobytes()
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at : at + n + 1] in learned:
            n += 1
        count, at = count + 1, at + n
    assert language_id.phrases(model, data, np.array([0, len(data)]))[0, 0] == count


@pytest.mark.parametrize("known", [1, 2, 3, 4])
def test_a_language_with_few_texts_is_found(known):
    import pyarrow as pa
    import pyarrow.parquet as pq

    texts: dict[str, dict[str, None]] = {}
    for r in pq.read_table(os.path.join(data_dir("sf0.01"), "documents.parquet")).sort_by("doc_id").to_pylist():
        if r["lang"] and r["text"]:
            texts.setdefault(r["lang"], {})[r["text"][:500]] = None
    model = language_id.build({k: list(v)[: known if k == "es" else 50] for k, v in texts.items()})
    for k, name in enumerate(model.languages):
        data, offsets = buffers.text_bytes(pa.array(list(texts[name])[50:]))
        needed = language_id.phrases(model, buffers.lower_ascii(data), offsets) / model.usual[:, None]
        assert (needed.argmin(0) == k).mean() > 0.9


def test_a_foreign_opening_does_not_hide_the_rest(spark):
    # Made up: every text opens with the same long English notice.
    notice = "all rights reserved by the owner of this page and its parts " * 10
    words = {"x": ["zug", "wald", "berg", "fluss"], "y": ["mela", "pane", "luna", "sole"]}
    rng = np.random.default_rng(4)
    rows = [(i, notice + " ".join(rng.choice(words["xy"[i % 2]], 500)), "xy"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    rest = spark.createDataFrame([(0, "wald berg zug fluss"), (1, "luna pane sole mela")], "doc_id bigint, text string")
    found = language_id.identify(rest, language_id.learn(docs, F.lit(True))).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "x", 1: "y"}
    assert all(r["score"] > 0.6 for r in found)
    pieces = docs.select(language_id.excerpt(F.col("text"), F.col("doc_id")).alias("e"), "text").collect()
    assert all(len(r["e"]) == 504 and all(p in r["text"] for p in r["e"].split("\n")) for r in pieces)


def test_languages_on_held_out_texts(spark, odd, empty):
    folder = data_dir("sf0.01")
    rows = language_id.document_languages(spark, folder).where("held_out")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    assert rows.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language_id.build({"en": ["the and of"] * 8})
    unknown = language_id.identify(odd, model).where("lang_pred = 'und'").count()
    assert unknown == sum(not re.search(r"[^\W\d_]", t or "") for _, t in ODD_TEXTS)
    assert language_id.identify(empty, model).count() == 0


def test_word_buffers_match_split():
    import pyarrow as pa

    texts = ["a b", None, "", "longer-than-eight-bytes x", " lead", "trail ", "b"]
    words = buffers.blank_words(*buffers.text_bytes(pa.array(texts)))
    raw = words.data.tobytes()
    got = [[raw[a:b] for a, b in zip(words.start[i:j], words.end[i:j])] for i, j in zip(words.first, words.first[1:])]
    assert got == [(t or "").encode().split() for t in texts]
    hashes = dict(zip([w for t in got for w in t], buffers.word_hashes(words).tolist()))
    assert len(set(hashes.values())) == len(hashes)
