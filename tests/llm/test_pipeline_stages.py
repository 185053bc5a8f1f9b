"""Each stage of the corpus pipeline on small rows with odd values and clashing columns.

Texts, credentials and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import decontaminate, licenses, quality, secrets
from stratum.llm.text import find_words

CLASHES = ("text_stats", "node", "row_node", "secrets", "found_secrets", "spans", "found", "words", "n", "places")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    copy = " ".join(f"w{i}" for i in range(60))
    rows = [(1, copy), (2, copy + " more"), (3, f"so {item.title()} ends"), (4, None), (5, ""), (6, "password = hunter2222"), (6, "password = hunter2222"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit(f"own {name}") for name in CLASHES})
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("stage, kept", [
    (corpus_pipeline.keep_good_texts, [1, 2, 3, 4, 5, 6, 6, None]),
    (corpus_pipeline.keep_one_of_each_group, [1, 3, 4, 5, 6, None]),
    (corpus_pipeline.drop_benchmark_texts, [1, 2, 4, 5, 6, 6, None]),
    (corpus_pipeline.mask_secrets, [1, 2, 3, 4, 5, 6, 6, None]),
])
def test_stage_keeps_clean_rows_and_all_columns(spark, tables, stage, kept):
    folder, docs = tables
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert result.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, kept))
    assert all(r[name] == f"own {name}" for r in rows for name in CLASHES)
    texts = {r["text"] for r in rows if r["doc_id"] == 6}
    assert texts == ({"[SECRET]"} if stage is corpus_pipeline.mask_secrets else {"password = hunter2222"})
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline_packs_what_it_kept(spark, tables):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tables[0]).collect()} == {1, 4, 5, 6, None}


def test_text_jobs_keep_clashing_columns(tables):
    docs = tables[1]
    assert licenses.license_matches(docs).select("found").distinct().count() == 1
    scored = quality.quality_scores(docs, quality.RuleEnsemble((), (), 0.0))
    assert scored.select("text_stats").distinct().count() == 1


def test_long_words_made_to_collide_have_different_hashes():
    signs = [bin(i).count("1") % 2 for i in range(4096)]
    words = [bytes(97 + (sign ^ flip) for sign in signs) for flip in (0, 1)]
    hashes, _, _ = find_words(np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8))
    assert hashes[0] != hashes[1]


def entropy(text):
    return -sum(k / 20 * np.log2(k / 20) for k in (text.count(c) for c in set(text)))


def test_secrets_equal_a_plain_scan(spark):
    rng = random.Random(4)
    pieces = ["password=", "Token : '", "api_key=", "AKIA", " ", "\n", ".", "é", "abc", "0" * 24, "example", "=", "secret"]
    letters = string.ascii_letters + string.digits + "+/_-"
    make = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 45)))
    hexes = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(15, 40)))
    texts = ["".join(rng.choice([rng.choice(pieces), make(), hexes(), make().upper()]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for row in found.collect():
        text = row["text"]
        base = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN.replace(r"\x20", " "), text) if len(m.group(1)) >= 6]
        base += [(m.start(), kind, m.end()) for kind, pattern in ((1, secrets.ACCESS), (2, secrets.HEX)) for m in re.finditer(pattern, text)]
        assert sorted((s["start"], s["kind"], s["end"]) for s in row["secrets"] if s["kind"] < 3) == sorted(base)
        for span in (s for s in row["secrets"] if s["kind"] == 3):
            assert max(entropy(span["value"][i : i + 20]) for i in range(len(span["value"]) - 19)) >= 3.0 - 1e-9
        # Whatever looks random enough for every class is covered by some span.
        covered = {at for s in row["secrets"] for at in range(s["start"], s["end"])}
        for match in re.finditer(secrets.CANDIDATE, text):
            value = match.group()
            best = max(entropy(value[i : i + 20]) for i in range(len(value) - 19))
            if best > 3.8 and re.search("[0-9]", value) and "example" not in value.lower():
                assert covered >= set(range(match.start(), match.end()))


def test_long_unbroken_strings_are_scanned_once(spark):
    rng = random.Random(5)
    value = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(300_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, f"x {value}")], "doc_id int, text string")).first()["secrets"]
    assert [(s["start"], s["end"]) for s in found] == [(2, 300_002)]


def test_keys_of_letters_are_found_but_not_names(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choice(string.ascii_letters) for _ in range(32)) for _ in range(300)]
    names = ["getUserAccountFromDatabaseConnection", "XMLHttpRequestJSONParser", "some_long_identifier_in_snake_case", "org/apache/spark/sql/execution", "ABSTRACT_FACTORY_DEFINITION"]
    flagged = lambda some: spark.createDataFrame([(s,) for s in some], "s string").where(secrets.suspicious(F.col("s"))).count()
    assert flagged(keys) > 270 and flagged(names) == 0


def test_benchmark_words_equal_a_plain_scan(spark):
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "X", "1"])
    items = [(f"i{k}", " ".join(word() for _ in range(rng.choice([0, 1, 3, 10, 14])))) for k in range(12)] + [("i0", "again a"), ("none", None)]
    texts = []
    for _ in range(80):
        parts = [rng.choice([lambda: rng.choice(items)[1] or "", lambda: " ".join(word() for _ in range(9))])().upper() for _ in range(rng.randint(0, 4))]
        texts.append(" - ".join(parts))
    got = decontaminate.contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for row in got:
        words, hit, held = split(texts[row["doc_id"]]), set(), set()
        for name, text in items:
            own = split(text)
            for start in range(max(1, len(own) - 9)) if own else ():
                window = own[start : start + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(name)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held))
