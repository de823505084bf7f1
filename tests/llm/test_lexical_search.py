"""Ranked search against scoring every document, on small texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import lexical_search
from starmart.llm.lexical_search import ImpactLists, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(documents, queries, k):
    """Every document's score for every query, in plain Python."""
    counted = [(i, Counter(plain_terms(t))) for i, t in documents]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_documents, n_terms = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for name, text in queries:
        asked.setdefault(name, []).extend(plain_terms(text))
    for name, terms in asked.items():
        scores = []
        for i, c, n in counted:
            m = 75 + 25 * n * n_documents // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1):
            yield name, rank, i, -score


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: common and rare words, exact copies that tie, odd values, one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcéßΣ0", k=rng.randint(1, 4))) for _ in range(150)]
    make = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=n))
    texts = [None, "", " ,;\n", "ÀB a_b C\x7fd"] + [make(rng.randint(1, 60)).title() for _ in range(150)]
    texts += [texts[10]] * 30 + [make(4000)]
    documents = list(enumerate(texts)) + [(7, texts[7]), (None, texts[8])]
    queries = [(1, make(9)), (2, make(3) + " zzz"), (3, None), (4, "zzz"), (5, texts[10]), (6, ""), (6, make(4)), (6, make(4)), (None, "a b")]
    return documents, queries


def test_terms_fold_only_ascii_capitals():
    assert [t.decode() for t in terms_of("ÀB a_b C\x7fd É9")] == ["Àb", "a", "b", "c", "d", "É9"]


@pytest.mark.parametrize("entries,query_bytes", [(2_000_000, 4 << 20), (300, 40)])
def test_search_equals_scoring_every_document(spark, rows, monkeypatch, entries, query_bytes):
    documents, queries = rows
    monkeypatch.setattr(lexical_search, "PART_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    # Other columns with clashing names are ignored.
    docs = spark.createDataFrame([(*r, "x", 1) for r in documents], "doc_id long, text string, terms string, n int")
    items = spark.createDataFrame([(*r, 0) for r in queries], "item_id long, text string, score int")
    found = search(docs, items, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(documents, queries, 20), key=str)


def test_empty_tables_find_nothing(spark, rows):
    documents, queries = (spark.createDataFrame(r, s) for r, s in zip(rows, ("doc_id long, text string", "item_id long, text string")))
    assert search(documents.limit(0), queries).count() == 0
    assert search(documents, queries.limit(0)).count() == 0


def test_reading_stops_before_the_ends_of_the_lists():
    # One document leads every list, so what comes after the first entries cannot matter.
    n, terms = 5000, 3
    impacts = np.arange(n, 0, -1, np.int64)
    impacts[0] = 10 * n
    lists = ImpactLists(np.tile(np.arange(n), terms), np.repeat(np.arange(terms), n), np.tile(impacts, terms), n)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                read.append(key.stop)
            return super().__getitem__(key)

    lists.documents = lists.documents.view(Counted)
    found, scores = lists.best({0: 1, 1: 1, 2: 2}, 1)
    assert found.tolist() == [0] and scores.tolist() == [40 * n]
    assert max(read) < 2 * n + 200
