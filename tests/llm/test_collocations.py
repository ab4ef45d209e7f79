"""Phrases against a plain count in Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import collocations
from cohortlens.llm.collocations import count_windows, merged, mine_phrases, parts_of, read_part, summed


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, longest, least, most):
    counts, size, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            counts[lang].update(
                tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        ranked = []
        for p, a in found.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not inside[p] or 100 * inside[p] < 50 * a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, rest, size[lang], -score)
                for i, (score, a, p, left, rest) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_match_a_plain_count(spark, longest, monkeypatch):
    monkeypatch.setattr(collocations, "CANDIDATES_TOGETHER", 20)
    rng = random.Random(longest)
    words = ["a", "The", "the", "old", "sea", "É", "ß", "漢字", "x y", "\x00", "new york", "of the sea", "-"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    rows = [(rng.choice(["en", "en", "de", None, ""]),
             "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(90)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("fr", "one two"), *[("en", "same old text again and again")] * 30]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "7 AS n", "'x' AS words").repartition(5)
    got = sorted(tuple(r) for r in mine_phrases(docs, longest, least=10, most=40).collect())
    assert got == expected(rows, longest, 10, 40)


def test_a_phrase_is_one_row_however_many_partitions_hold_it(spark):
    rows = [("en", f"the old sea is wide, once{i} only{i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6)
    found = [tuple(r)[1:] for r in count_windows(docs, 3, least=10).where("w2 != ''").collect()]
    assert sorted(found) == [("is", "wide", "", 60), ("old", "sea", "is", 60), ("sea", "is", "wide", 60),
                             ("the", "old", "sea", 60)]


def test_parts_give_the_same_sums_in_one_step_or_several():
    texts = [["a b c a b c", "É b c. a"], ["b c a", None, "c c c c"], ["a b c"]]
    parts = [read_part(part, 3) for some in texts
             for part in parts_of(pa.table({"lang": ["en"] * len(some), "text": some}), 3, 1)]
    once, steps = merged(parts), merged([merged(parts[:2]), *parts[2:]])
    assert once.words.equals(steps.words)
    assert np.array_equal([*once.columns, once.times], [*steps.columns, steps.times])
    assert once.times.sum() == 20


def test_rows_of_numbers_too_large_for_one_code_are_summed():
    large = np.array([1 << 40, 5, 1 << 40, 5])
    columns, times = summed([large, large, large], np.array([1, 2, 3, 4]))
    assert [c.tolist() for c in columns] == [[5, 1 << 40]] * 3 and times.tolist() == [6, 4]


def test_products_may_pass_64_bits(spark):
    rows = [("en", "a b", 2, 3 * 10**10), ("en", "a", 1, 4 * 10**10), ("en", "b", 1, 5 * 10**12)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, f long")
    got = collocations.score_phrases(counts.where("words = 2"), counts).collect()
    assert [tuple(r)[2:] for r in got] == [(3 * 10**10, 4 * 10**10, 5 * 10**12, 4500)]


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
