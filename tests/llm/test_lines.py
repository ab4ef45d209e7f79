"""Quality rules against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter

from cohortlens.llm.lines import apply_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_base_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    parts = ["a", "sea", "Ünder#", "the", "*", "\n", "\n\n", " \t", "\r", "漢字"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(120))) for _ in range(80)]
    texts += [None, "", "\n", "one\ntwo\none\n one", "w " * 4000, "\n".join(["same line here"] * 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' AS source")
    got = {r.doc_id: tuple(r[2:8]) for r in apply_quality_rules(docs.repartition(4)).drop("kept", "kept_text")
           .select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                   "base_failed").collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_lines_that_a_host_repeats_go_from_all_but_one_document(spark):
    own = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{own} {i}\nAll  RIGHTS reserved\nend {i}", "a") for i in range(5)]
    rows += [(9, f"{own}\nall rights reserved", "b"), (10, f"{own}\nall rights reserved", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = {r.doc_id: r for r in apply_quality_rules(docs, most_documents=4).collect()}
    assert got[0].kept_text == rows[0][1] and got[9].n_common_words == got[10].n_common_words == 0
    assert got[3].kept_text == f"{own} 3\nend 3" and got[3].n_common_words == 3 and got[3].kept


def test_removed_last_lines_leave_the_next_document_alone(spark):
    rows = [(i, f"Ünder {i} {i}\nends alike", "a") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    got = {r.doc_id: r.kept_text for r in apply_quality_rules(docs, most_documents=4).collect()}
    assert got == {i: rows[i][1] if i == 0 else f"Ünder {i} {i}\n" for i in range(6)}


def test_documents_of_common_lines_are_rejected(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text, "a") for i in range(5)], "doc_id long, text string, source string")
    assert [r.doc_id for r in apply_quality_rules(docs, most_documents=4).where("kept").collect()] == [0]


def test_common_lines_are_judged_by_the_size_of_their_host(spark):
    """One line in 15 documents: a third of the small host, a twentieth of the large one."""
    rows = [(i, f"own {i}" + "\nshared line" * (i % 300 < 15), "small" if i < 45 else "large")
            for i in [*range(45), *range(300, 600)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = apply_quality_rules(docs).where("n_common_words > 0").collect()
    assert sorted(r.doc_id for r in got) == list(range(1, 15))


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
