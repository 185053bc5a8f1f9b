"""Find licence notices in texts with a positional index of rare words.

Each template is a short notice or phrase with the share of its words that
must stand in place, and key phrases that must stand there without a change.
Of each template only the words rarest among all documents are indexed: as
many as the wording may lack, and one more, so every acceptable occurrence
holds at least one of them.  A document's words are looked up in the index;
hits that agree on where a template would begin propose a place, and only such
places are compared word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import alnum_words, text_bytes, unused
from stratum.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A wording to look for: the label it gives and what may not change in it."""

    label: str
    wording: str
    keys: tuple[str, ...] = ()
    share: float = 1.0
    phrase: bool = False


# Phrases that name a licence.
PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

# Opening sentences of common licence notices.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted free of charge",), 0.8,
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy "
        "of the license at",
        ("except in compliance with the license",), 0.8,
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license",
        ("free software", "redistribute it and or modify it"), 0.8,
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        ("source and binary forms",), 0.8,
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",), 0.8,
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        ("mozilla public license",), 0.8,
    ),
    Template(
        "cc",
        "this work is licensed under a creative commons attribution license",
        ("creative commons",), 0.7,
    ),
)

MATCHES = "struct<n_words: long, matches: array<struct<label: string, phrase: boolean, start: long, length: int, share: double>>>"
MATCH_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(pa.struct([
            ("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
            ("length", pa.int32()), ("share", pa.float64()),
        ]))),
    ]
)


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of a few given words stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                found.update(words.intersection(alnum_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
            ["word", "n"],
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """Postings from rare words to the templates and places they stand at."""

    def __init__(self, templates: tuple[Template, ...], frequencies: dict[bytes, int]):
        self.templates = templates
        self.words = [t.wording.encode().split() for t in templates]
        self.need = [-int(-t.share * len(w) // 1) for t, w in zip(templates, self.words)]
        self.keys = [[k.encode().split() for k in t.keys] for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, (words, need) in enumerate(zip(self.words, self.need)):
            places = sorted(range(len(words)), key=lambda p: (frequencies.get(words[p], 0), p))
            for place in places[: len(words) - need + 1]:
                self.postings.setdefault(words[place], []).append((number, place))

    def matches(self, words: list[bytes]) -> list[dict]:
        """All places where a template stands, in order of template and start."""
        postings = self.postings
        if postings.keys().isdisjoint(words):
            return []
        starts = {
            (number, at - place)
            for at, word in enumerate(words)
            if word in postings
            for number, place in postings[word]
        }
        found = []
        for number, start in sorted(starts):
            template, wording = self.templates[number], self.words[number]
            there = words[max(start, 0) : start + len(wording)]
            kept = sum(a == b for a, b in zip(there, wording[max(-start, 0) :]))
            if kept >= self.need[number] and all(stands_in(k, there) for k in self.keys[number]):
                found.append({
                    "label": template.label, "phrase": template.phrase, "start": max(start, 0),
                    "length": len(there), "share": kept / len(wording),
                })
        return found


def stands_in(phrase: list[bytes], words: list[bytes]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def license_matches(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Add ``n_words`` and ``matches`` to documents.

    A match has its label, whether it is a bare phrase, its first word's
    position, its length in words and the share of the wording in place.  A
    null or empty text has no words and no matches; rows are never merged, so
    repeated documents are each answered; columns of those two names are
    replaced.
    """
    words = {w for t in templates for w in t.wording.encode().split()}
    index = TemplateIndex(templates, word_frequencies(docs, words))

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        split = map(alnum_words, text_bytes(texts))
        return pa.array([{"n_words": len(w), "matches": index.matches(w)} for w in split], MATCH_TYPE)

    kept = [c for c in docs.columns if c not in ("n_words", "matches")]
    found = unused(docs, "found")
    return docs.select(*kept, find("text").alias(found)).select(*kept, f"{found}.n_words", f"{found}.matches")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document.

    ``score`` is the share of its wording that the best match keeps.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_matches(docs).withColumn("phrases", F.filter("matches", lambda m: m["phrase"]))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(F.col(f"{c}.label"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        joined("phrases").alias("base_labels"),
        joined("matches").alias("labels"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )
