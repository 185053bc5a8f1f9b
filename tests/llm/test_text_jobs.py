"""Text jobs against plain Python on small rows, odd ones included.

Texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import decontaminate, id_files, language_model, licenses, neighbours, packing, quality, secrets, similar, toxicity
from stratum.llm.text import find_words, repeats, word_hashes
from stratum.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, n long"
LONG = " ".join(f"w{i % 700}x{i % 13}" for i in range(6000))
ODD = [
    (1, "The quick brown fox, it jumps.", 1), (2, None, 2), (3, "", 3), (4, " \n\t ", 4), (5, LONG, None),
    (6, "The quick brown fox, it jumps.", 6), (6, "The quick brown fox, it jumps.", 6), (None, "no id é É !!&& it's", 8),
    (9, "<|endoftext|> Größe ÀÉ 12345 don't", 9),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_hash_alike_wherever_they_stand():
    hashes = word_hashes([b"b a", b"", b"a  ab b", b"x" * 3_000_000 + b" a"])
    assert [len(h) for h in hashes] == [2, 0, 3, 2]
    assert hashes[0][1] == hashes[2][0] == hashes[3][1] and hashes[0][0] == hashes[2][2]
    assert len({*hashes[2].tolist()}) == 3
    assert find_words(np.frombuffer(b"  ", np.uint8))[0].size == 0


def test_repeated_values_are_counted():
    parts = [np.array([5, 1, 5, 9], np.uint64), np.array([9, 9, 2], np.uint64)]
    values, times = repeats(parts)
    assert values.tolist() == [5, 9] and times.tolist() == [2, 3] and parts == []
    assert [len(x) for x in repeats([np.array([3], np.uint64)])] == [0, 0]
    assert [len(x) for x in repeats([np.empty(0, np.uint64)])] == [0, 0]


def test_id_files_read_back_as_written(odd, empty, encode):
    got = id_files.read_id_files(id_files.write_id_files(odd, end_id=1)).collect()
    want, at = [], 0
    for doc_id, text, _ in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encode(text), 1]
        want.append((doc_id, at, len(ids), crc(ids)))
        at += len(ids)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert id_files.read_id_files(id_files.write_id_files(empty, end_id=1)).count() == 0


def test_key_index_is_minimal_and_refuses_other_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    index = id_files.KeyIndex.build(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert id_files.KeyIndex.build(np.array([7])).slots(np.array([7])).tolist() == [0]


def test_packing_places_every_piece_once(odd, empty, encode):
    rows = packing.packed_documents(odd, capacity=64).collect()
    ids = [[*encode(text), 0] for _, text, _ in ODD]
    whole = sorted(crc(one[i : i + 64]) for one in ids for i in range(0, len(one), 64))
    assert sorted(zlib.crc32(r["ids"]) for r in rows) == whole
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)
    long_ = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == 5)
    assert [x for _, some in long_ for x in np.frombuffer(some, "<u4")] == ids[4]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for row in group:
            assert row["offset"] == at
            at += row["length"]
        assert at <= 64
    assert sorted(r["ids_crc32"] for r in packing.with_checksums(packing.packed_documents(odd, capacity=64)).collect()) == whole
    assert packing.packed_documents(empty).count() == 0


def test_fullest_combination_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        items = rng.integers(1, 30, 8).tolist()
        best = max(s for n in range(9) for c in itertools.combinations(items, n) if (s := sum(c)) <= 50)
        counts = {x: items.count(x) for x in items}
        chosen = packing.fullest(counts, 50)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= counts[k] for k, n in chosen.items())


def test_neighbours_equal_brute_force_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(900)]
    rows += [(900, rows[0][1]), (901, None), (902, [0.0] * 8), (903, [1.0] * 7 + [None]), (904, [float("nan")] * 8), (None, rows[1][1])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = neighbours.nearest(table, table.where("id % 100 = 0 or id > 899"), k=5, factor=1.0).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    fine = rows[:901]
    assert {q for q, _ in found} == {*range(0, 901, 100)}
    for query in range(0, 901, 100):
        near = sorted((math.dist(fine[query][1], v), i) for i, v in fine if i != query)[:5]
        for rank, (score, other) in enumerate(near, 1):
            assert found[query, rank][0] == other and abs(found[query, rank][1] - score) < 1e-9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_similar_documents_equal_all_pairs(spark, odd, empty):
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        base = [f"t{x}" for x in rng.integers(0, 400, int(rng.integers(3, 120)))]
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for at in rng.integers(0, len(copy), changes):
                copy[at] = f"n{rng.integers(0, 10**9)}"
            texts.append(" ".join(copy))
    rows = [(i + 100, t, 0) for i, t in enumerate(texts)]
    got = {r["doc_id"]: tuple(r)[1:] for r in similar.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} for i, t, _ in rows for w in [t.split()]}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    again = similar.similar_documents(odd).collect()
    assert len(again) == len(ODD)
    assert {(r["doc_id"], r["component_id"]) for r in again if r["n_shingles"]} == {(1, 1), (6, 1), (5, 5), (None, None), (9, 9)}
    assert similar.similar_documents(empty).count() == 0


def test_language_scores_equal_exact_counts(odd, empty):
    got = sorted(language_model.language_scores(odd, odd).collect(), key=lambda r: r["base_score"])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), "\n"] for _, t, _ in ODD]
    every = [w for t in tokens for w in t]
    norm = len(every) + 0.5 * (len(set(every)) + 1)
    want = sorted(sum(math.log10((every.count(w) + 0.5) / norm) for w in t) for t in tokens)
    assert np.allclose([r["base_score"] for r in got], want)
    assert all(r["n_known"] == r["n_tokens"] and r["train_tokens"] == len(every) and r["score"] < 0 for r in got)
    assert language_model.language_scores(odd, empty).where("n_known = 0 and train_tokens = 0").count() == len(ODD)
    assert language_model.language_scores(empty, empty).count() == 0


def test_language_model_keeps_rare_ngrams_however_many(spark):
    grams = np.random.default_rng(5).integers(-(2**62), 2**62, 600)
    times = [1, 2, 5] * 200
    counts = spark.createDataFrame(list(zip(grams.tolist(), times)), "gram long, n long")
    folder, parts = language_model.build_filter(counts, part_keys=500)
    assert parts == 3  # 1, 2 and 3 keys for each count
    assert language_model.estimated_counts(folder, parts, grams.view(np.uint64)).tolist() == [1, 3, 6] * 200
    once = spark.createDataFrame([(1, "a b c", 1)], SCHEMA)
    chance = 1.5 / (4 + 0.5 * 5)
    want = math.log10(chance) + 3 * math.log10(0.6 + 0.4 * chance)
    assert abs(language_model.language_scores(once, once).first()["score"] - want) < 1e-9


def test_language_scores_do_not_depend_on_the_table_of_frequent_words(odd, small_dir, spark):
    prose = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    for texts in (odd.select("doc_id", "text"), prose):
        scores = [
            sorted(tuple(r) for r in language_model.language_scores(texts.where("doc_id is not null"), texts, some).collect())
            for some in (0, 40, language_model.KNOWN)
        ]
        assert np.allclose(scores[0], scores[1], rtol=1e-12) and np.allclose(scores[0], scores[2], rtol=1e-12)


def test_secrets_are_found_placed_and_masked(spark, odd, empty):
    key = "q7Rt2LmX9vBz4KpW8sYd3HnC"
    text = f"é password = \"hunter22\" secret=token: abc {'0f' * 14} id {key} x AKIA{'Z9' * 9} 12345678901234567890123"
    docs = spark.createDataFrame([(1, text, 1)], SCHEMA)
    found = secrets.find_secrets(docs)
    row = found.select("secrets", secrets.redacted(found["text"], found["secrets"]).alias("clean")).first()
    pieces = {(s["kind"], text[s["start"] : s["end"]]) for s in row["secrets"]}
    assert pieces == {(0, 'password = "hunter22'), (2, "0f" * 14), (3, key), (1, "AKIA" + "Z9" * 9)}
    assert row["clean"] == f"é [SECRET]\" secret=token: abc [SECRET] id [SECRET] x [SECRET] 12345678901234567890123"
    assert secrets.find_secrets(odd).where("size(secrets) > 0").count() == 0
    assert secrets.find_secrets(empty).count() == 0
    counts = [key[:20].count(c) for c in set(key[:20])]
    entropy = -sum(c / 20 * math.log2(c / 20) for c in counts)
    one = spark.createDataFrame([(key[:20],)], "s string")
    assert abs(one.select(secrets.window_entropy(one["s"])).first()[0] - entropy) < 1e-9


def test_random_key_with_one_digit_is_found(spark):
    key = "kRtYpLmQzXwVbNc7JhGfDsAe"  # made up for the test
    found = secrets.find_secrets(spark.createDataFrame([(1, f"the key is {key}", 1)], SCHEMA)).first()["secrets"]
    assert [(s["kind"], s["value"]) for s in found] == [(3, key)]


def test_secret_joined_to_a_key_id_is_masked_too(spark):
    pair = f"AKIA{'Z9' * 8}/q7Rt2LmX9vBz4KpW8sYd3HnC"  # made up for the test
    found = secrets.find_secrets(spark.createDataFrame([(1, f"use {pair} now", 1)], SCHEMA))
    row = found.select("secrets", secrets.redacted(found["text"], found["secrets"]).alias("clean")).first()
    assert [(s["kind"], s["start"], s["end"]) for s in row["secrets"]] == [(1, 4, 24), (3, 4, 4 + len(pair))]
    assert row["clean"] == "use [SECRET] now"


def test_benchmark_windows_cover_their_words(spark, odd, empty):
    items = spark.createDataFrame([(1, "A b c d e f g h i j k l"), (2, "Short ITEM"), (3, None), (4, "..."), (None, "lone words")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a B c, d e f g h i j k y short item short"), (2, "b c d e f g h i j"), (3, None), (4, "lone words"), (4, "lone words")], "doc_id long, text string")
    got = sorted(tuple(r) for r in decontaminate.contamination(docs, items).drop("node").collect())
    assert got == [(1, 16, 13, 2, ["1", "2"]), (2, 9, 0, 0, []), (3, 0, 0, 0, []), (4, 2, 2, 0, []), (4, 2, 2, 0, [])]
    assert decontaminate.contamination(odd, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, items).count() == 0


def test_license_notices_allow_small_changes(spark, odd):
    notice = next(t for t in licenses.NOTICES if t.label == "bsd").wording.replace("modification", "changes")
    docs = spark.createDataFrame([(1, f"x {notice.upper()}", 0), (2, "The MIT License. mit license", 0), (3, "mit of license", 0)], SCHEMA)
    got = {r["doc_id"]: [(m["label"], m["start"]) for m in r["matches"]] for r in licenses.license_matches(docs).collect()}
    assert got == {1: [("bsd", 1)], 2: [("mit", 1), ("mit", 3)], 3: []}
    assert licenses.license_matches(odd).where("size(matches) = 0").count() == len(ODD)


def test_classifiers_tell_held_out_documents(spark, data_root, odd, empty):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert good.where("predicted = quality").count() > 0.98 * good.count()
    bad = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert bad.where("predicted = toxic").count() > 0.94 * bad.count()
    model = quality.learn_quality(odd, labels.limit(0))
    assert quality.quality_scores(odd, model).where("quality_score between 0 and 1").count() == len(ODD)
    assert toxicity.learn_toxicity(empty, labels.limit(0)) is None
