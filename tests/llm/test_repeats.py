"""Repeated passages and byte strings against brute force, on texts made up for the tests."""

import random
import re

import pytest

from cohortlens.llm.passages import remove_repeated_passages
from cohortlens.llm.suffixes import remove_shared_bytes


def corpus(seed=3, n=60):
    """Texts over few words, with copies, spliced passages and odd rows."""
    rng = random.Random(seed)
    words = ["a", "the", "of", "Ünder", "sea", "x" * 70, "no,", " wide", "12"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 90))) for _ in range(n)]
    for i in range(10, n):
        source = texts[rng.randrange(i)]
        if rng.random() < 0.3:
            texts[i] = source
        elif rng.random() < 0.6:
            at = rng.randrange(len(source) + 1)
            texts[i] = texts[i][:40] + "\n\t" + source[at:at + 300] + " " + texts[i][40:80]
    texts[4:8] = ["", None, " \n ", "word " * 500]
    ids = rng.sample(range(-50, 10 * n), n)
    return list(zip(ids, texts))


def passages_by_hand(rows, window):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        text = text or ""
        places = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        words, gone = [m[0] for m in places], set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.setdefault(run, i)
        ends = [m.start() for m in places[1:]] + [len(text)]
        kept = text[:places[0].start()] if places else text
        kept += "".join(text[m.start():end] for i, (m, end) in enumerate(zip(places, ends)) if i not in gone)
        out[doc] = (len(words), len(gone), kept)
    return out


def bytes_by_hand(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        runs = [data[i:i + length] for i in range(len(data) - length + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + length)}
        seen.update(runs)
        out[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone),
                    bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("window", [2, 5, 20])
def test_passages_match_brute_force(spark, window):
    rows = corpus(window)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == passages_by_hand(rows, window)


@pytest.mark.parametrize("length", [2, 9, 50])
def test_bytes_match_brute_force(spark, length):
    rows = corpus(length)
    got = remove_shared_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} \
        == bytes_by_hand(rows, length)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_shared_bytes])
def test_odd_tables(spark, remove):
    """No rows, null ids, repeated rows, and columns named like the added ones."""
    schema = "doc_id long, text string, N_REMOVED string, tag int"
    assert remove(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(map(str, range(60)))
    rows = [(1, text, "old", 7), (1, text, "old", 7), (None, text, "old", 8)]
    got = remove(spark.createDataFrame(rows, schema))
    assert [c.lower() for c in got.columns].count("n_removed") == 1
    assert sorted((r.tag, r.n_removed > 0) for r in got.collect()) == [(7, False), (7, False), (8, True)]


def test_texts_travel_once(spark):
    """Later steps reuse the shuffle that brought the blocks together."""
    done = remove_repeated_passages(spark.createDataFrame(corpus(), "doc_id long, text string"))
    done.collect()
    assert done._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 2
