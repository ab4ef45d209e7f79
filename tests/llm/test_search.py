"""Ranked search against a plain ranking in Python, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import search
from cohortlens.llm.search import accumulate, search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, most=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            norm = 100 - 90 + (90 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(out)


@pytest.mark.parametrize("segment, query_bytes", [(1 << 14, 1 << 20), (13, 300)])
def test_ranks_match_a_plain_ranking(spark, monkeypatch, segment, query_bytes):
    """The second case has many small segments and several blocks of queries."""
    monkeypatch.setattr(search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["The", "the", "É", "é", "漢字", "-", "x_y", "a\x00b", "…"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda most: " ".join(rng.choices(words, weights, k=rng.randrange(most)))
    docs = [(i, text(80)) for i in range(250)] + [(900 + i, "w50 w51 the same") for i in range(30)]
    docs += [(800, None), (801, ""), (802, "w59 " * 5000), (3, "w50 the")]
    queries = [(i, text(25)) for i in range(40)] + [(90, None), (91, "nowhere"), (92, "w50 w51"), (None, "w59")]
    asked = spark.createDataFrame(queries + queries[:5], "item_id long, text string").selectExpr("*", "1 AS doc_id")
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score").repartition(4)
    got = [tuple(r) for r in search_documents(rows, asked).collect()]
    assert sorted(r for r in got if r[0] is not None) == expected(docs, queries[:-1])
    assert [r[1:] for r in got if r[0] is None] == [r[1:] for r in expected(docs, [(0, "w59")])]


def test_no_accumulators_once_new_documents_cannot_win():
    lists = [(np.array([2, 3]), np.array([100, 90])), (np.array([0, 2]), np.array([5, 5]))]
    assert accumulate(lists, 5, 2, 0).tolist() == [0, 0, 105, 90, 0]
    assert accumulate(lists, 5, 3, 0).tolist() == [5, 0, 105, 90, 0]
    assert accumulate(lists, 5, 3, 7).tolist() == [0, 0, 105, 90, 0]


def test_empty_tables_and_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one three"), (5, "four")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "two one")], "item_id long, text string")
    assert [r.doc_id for r in search_documents(docs, queries).orderBy("rank").collect()] == [None, 4]
    assert search_documents(docs.limit(0), queries).collect() == []
    assert search_documents(docs, queries.limit(0)).collect() == []
