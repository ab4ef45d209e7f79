"""Near-duplicate groups against brute force, on texts made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from cohortlens.llm import near_copies as module
from cohortlens.operators.components import components
from cohortlens.llm.near_copies import listed_and_enough, near_copies


def groups_by_hand(rows, percent=85, k=5):
    sets = {}
    for doc, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {doc: (len(sets[doc]), top(doc), top(doc) == doc) for doc in docs}


def corpus(n=150, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Sea", "ÜBER", "the"]
    texts = [[rng.choice(words) for _ in range(rng.randrange(1, 120))] for _ in range(n // 3)]
    while len(texts) < n:
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy)
    texts = [" ".join(t) for t in texts] + ["", None, " \n", "Sea the", "sea THE", "the " * 3000]
    return list(zip(rng.sample(range(-100, 9000), len(texts)), texts))


@pytest.mark.parametrize("longest", [4096, 5])
def test_groups_match_brute_force(spark, monkeypatch, longest):
    """Also with lists so short that most are dealt out to several cells."""
    monkeypatch.setattr(module, "LONGEST_LIST", longest)
    rows = corpus()
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups_by_hand(rows)


@pytest.mark.parametrize("n, most", [(2, 1), (1500, 50)])
def test_links_of_a_list_take_little_memory(n, most):
    rng = np.random.default_rng(n)
    common = rng.integers(0, 1 << 62, 300, dtype=np.uint64)
    sets = [np.unique(np.r_[common, rng.integers(0, 1 << 62, 9, dtype=np.uint64)]) for _ in range(n)]
    tracemalloc.start()
    found = module.linked([*sets, common[:200]], 85)
    taken = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [0] * n + [n]
    assert taken < most << 20


def test_limits_follow_the_percentage():
    assert listed_and_enough(85) == (8, 40) and listed_and_enough(80) == (9, 36)
    assert listed_and_enough(100) == (1, 64)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string, component_id int")).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 150: 150, 200: 150}
