"""Operators on whole corpora: shards, near copies, shared passages, mixing, packing, the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlight.llm import buffers, chunk_dedup, jaccard_join, mixing, packing, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, weight int, tokens int"


def documents(spark, texts):
    rows = [(i, t, "en" if i and i % 3 else "de", f"s{(i or 0) % 4}", 0, 1, 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def made_up():
    """Random words: near copies with a few changed words, exact copies, blank and odd texts."""
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(4000)])
    texts = []
    for _ in range(60):
        base = rng.choice(words, rng.integers(1, 120))
        for _ in range(rng.integers(1, 5)):
            copy = base.copy()
            change = rng.random(len(copy)) < rng.choice([0, 0.01, 0.03, 0.06])
            copy[change] = rng.choice(words, change.sum())
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "one", "One", "one two", "same " * 400, "same " * 300]
    return [*enumerate(texts), (None, "one"), (len(texts), "one")]


def plain_groups(rows):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("block", [jaccard_join.BLOCK_SHINGLES, 150])
def test_near_copies_match_all_pairs(spark, made_up, block, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.similar_groups(documents(spark, made_up)).collect()}
    assert got.pop(None) == (1, None)
    assert got == plain_groups([r for r in made_up if r[0] is not None])


def test_similar_sets_meet_in_a_cell_though_empty_ones_are_left_out():
    rng = np.random.default_rng(3)
    pairs = []
    while len(pairs) < 3000:
        base = rng.integers(1, 1 << 63, rng.integers(4, 60), np.uint64)
        other = np.concatenate([base[rng.random(len(base)) < 0.9], rng.integers(1, 1 << 63, rng.integers(0, 3), np.uint64)])
        if 100 * len(np.intersect1d(base, other)) >= 80 * len(np.union1d(base, other)) and len(other) >= 4:
            pairs.append((np.sort(base), np.sort(other)))

    def cells(s):
        """For odd and even bands the cells and how many may be left out."""
        out = {}
        for band, n, spare in jaccard_join.sketch_plan(len(s)):
            keys = jaccard_join.sketch(s, band, n, spare)
            out[band & 1] = (keys.tolist(), max(0, spare - jaccard_join.empty_cells(s, n)))
        return out

    sketches = [[cells(s) for s in pair] for pair in pairs]
    common = Counter(k for pair in sketches for own in pair for keys, _ in own.values() for k in keys)

    def chosen(own):
        return {
            k for keys, spare in own.values() for k in sorted(keys, key=lambda k: (common[k], k))[: len(keys) - spare]
        }

    assert all(chosen(a) & chosen(b) for a, b in sketches)


def test_one_near_copy_stays(spark, made_up):
    docs = documents(spark, [*made_up, made_up[0]])
    kept = [r["doc_id"] for r in jaccard_join.drop_near_duplicates(docs).collect()]
    groups = plain_groups([r for r in made_up if r[0] is not None])
    assert sorted(k for k in kept if k is not None) == sorted(i for i, (_, root) in groups.items() if i == root)


def test_shards_are_even_and_keep_groups(spark):
    rng = np.random.default_rng(7)
    texts = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 400, 3000))] + [(5000 + i, "copy" * 9) for i in range(1500)]
    rows = sharding.shard_documents(documents(spark, [*texts, (None, None), (1, None)]), 8).collect()
    assert len(rows) == len(texts) + 2
    size, slots = {}, {}
    for r in rows:
        size[r["shard"]] = size.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(size.values()) - min(size.values()) < 900
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["text_crc32"] for r in rows} >= {0, zlib.crc32(b"copy" * 9)}
    assert sharding.shard_documents(documents(spark, []).limit(0)).count() == 0


def test_shared_passages_go_and_clean_texts_stay(spark):
    rng = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(9000)])

    def text(n):
        return " ".join(rng.choice(words, n))

    passages = [text(60) for _ in range(20)]
    clean = [(i, text(200)) for i in range(20)]
    shared = [(100 + i, f"{text(30)}\n{passages[i % 20]}\n{text(40)}") for i in range(60)]
    docs = documents(spark, [*clean, *shared, (900, None), (901, ""), (None, passages[0])])
    found = {r["doc_id"] for r in chunk_dedup.repeated_passages(docs).collect()}
    assert found <= {i for i, _ in shared[20:]} and len(found) >= 39
    after = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeats(docs).collect()}
    assert len(after) == docs.count()
    assert all(after[i] == t for i, t in [*clean, *shared[:20], (900, None), (901, "")])
    for i, t in shared[20:]:
        assert i not in found or (len(after[i].split()) < 115 and after[i].startswith(t.split("\n")[0][:100]))


def test_raking_meets_targets(spark):
    rows = [(a, b, 10 + 7 * a * b + a) for a in range(4) for b in range(3)]
    cells = spark.createDataFrame(rows, "a int, b int, tokens bigint")
    goal = {"a": [0.4, 0.3, 0.2, 0.1], "b": [0.2, 0.3, 0.5]}
    targets = {k: spark.createDataFrame(list(enumerate(v)), f"{k} int, target double") for k, v in goal.items()}
    raked = mixing.rake(cells, targets).toPandas()
    raked["mass"] = raked.tokens * raked.weight
    for name, shares in goal.items():
        assert np.allclose(raked.groupby(name).mass.sum() / raked.tokens.sum(), shares, atol=0.002)


def test_mixing_keeps_columns(spark, made_up):
    docs = documents(spark, made_up)
    sample = mixing.mixed_sample(docs)
    assert set(docs.columns) <= set(sample.columns)
    assert 0 < sample.count() < docs.count()
    assert sample.where("probability <= 0 or probability > 1 or tokens = 0").count() == 0
    assert mixing.mixed_sample(docs.limit(0)).count() == 0


def test_a_rare_source_does_not_thin_the_rest(spark):
    rows = [(i, "some plain words " * 30, "en" if i % 3 else "de", f"s{i % 2}") for i in range(2000)]
    rare = (9999, "some plain words", "en", "rare")
    docs = spark.createDataFrame([*rows, rare], "doc_id bigint, text string, lang string, source string")
    sample = mixing.mixed_sample(docs)
    got = {r["doc_id"]: r for r in sample.collect()}
    assert len(got) > 1600
    assert got[9999]["copies"] in (int(got[9999]["weight"]), int(got[9999]["weight"]) + 1) and got[9999]["copies"] > 5
    tokens = sum(r["copies"] * r["tokens"] for r in got.values())
    assert tokens == pytest.approx(2000 * 90, rel=0.05)
    assert mixing.repeated(sample).count() == sum(r["copies"] for r in got.values())
    half = mixing.mixed_sample(docs, rate=0.5).agg(F.sum(F.col("copies") * F.col("tokens"))).first()[0]
    assert half == pytest.approx(1000 * 90, rel=0.1)


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(0)
    for capacity in (1, 5, 16, 100):
        lengths = sorted(rng.integers(1, capacity + 1, 300).tolist(), reverse=True)
        bins, offsets = packing.best_fit(lengths, capacity)
        room: dict[int, int] = {}
        for length, number, offset in zip(lengths, bins, offsets):
            fitting = [r for r in room.values() if r >= length]
            before = room.get(number, capacity)
            assert offset == capacity - before
            assert before == (min(fitting) if fitting else capacity)
            room[number] = before - length


def test_pieces_hold_all_ids(spark, made_up):
    from tokenizers import Tokenizer

    path = packing.word_tokenizer()
    odd = [(9000, "It's 'S a\x1cb\x85c ΟΔΟΣ. İ 漢字 <|endoftext|> don't!! 12ab,"), (9001, "long words " * 3000)]
    odd.append((9002, "Some<|endoftext|>Thing. <|ENDOFTEXT|> <|startoftext|><|endoftext|>'s"))
    docs = documents(spark, [*made_up, *odd])
    rows = packing.pack_documents(docs, path, with_ids=True).collect()
    plain = Tokenizer.from_file(path)
    used: dict[int, list] = {}
    ids: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        if r["doc_id"] is not None:
            assert len(ids.get(r["doc_id"], b"")) == 4 * r["start"]
            ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + r["ids"]
    for i, t in [*made_up, *odd]:
        if i is not None:
            want = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
            assert np.frombuffer(ids[i], "<u4").tolist() == want
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def test_only_unknown_words_are_learned():
    words = packing.WordIds(packing.word_tokenizer())
    words.encode(pa.array(["one two, three"]))
    more = np.sort(np.append(words.hashes, np.array([0, 2**64 - 1], np.uint64)))
    assert words._unknown(more).tolist() == [0, 4] and words._unknown(words.hashes).tolist() == []


def test_pipeline_runs_through(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    # Made up: id 7 has a copy of another text, a text of its own, and a row twice.
    passage, own = " ".join(f"word{i}" for i in range(80)), " ".join(f"other{i}" for i in range(80))
    rows = [(1, passage), (7, passage), (7, own), (7, own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(tuple(r) for r in jaccard_join.drop_near_duplicates(docs).collect())
    assert len(kept) == 2 and (7, own) in kept and passage in {t for _, t in kept}
    left = chunk_dedup.drop_repeats(docs.where(f"text <> '{own}'").union(docs.where(f"text = '{own}'").limit(1)))
    assert (7, own) in {tuple(r) for r in left.collect()}


def test_parts_of_long_texts_are_small():
    texts = pa.array(["x" * 5_000_000, None, "a", "b" * 4_000_000, "", "c" * 3_000_000] + ["d"] * 3_000)
    cut = list(buffers.parts(texts, 4 << 20))
    # A text beyond the limit comes alone; 2,000 short ones come together.
    assert cut == [(0, 1), (1, 4), (5, 2_000), (2_005, 1_001)]
