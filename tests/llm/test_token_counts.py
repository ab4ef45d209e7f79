"""Token counts against the tokenizer's own encoding, on texts made up for the tests."""

import random

import pytest
from tokenizers import Tokenizer

from cohortlens.llm import token_counts
from cohortlens.llm.token_counts import TokenCounter, count_tokens
from cohortlens.llm.tokens import tokenizer_definition

PARTS = ["the", " ", "  ", "\n", "\t ", "Straße", "don't", "we'll", "'S", "1234", "½", "漢字かな", "🙂🙃", "é", " ", " ",
         "\x00", "\x1c", "\x85", "!!", "...", "<|endoftext|>", "<|endof", "text|>", "aaaaaaaaaaaa", "\U00011de3", "\U0001247a",
         "​", "ǅ", "٣"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition("byte_bpe_50k.json")


def own_count(definition, text):
    return len(Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library_on_mixed_texts(spark, definition):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "a", "<|endoftext|>", "x" * 3000, "ab " * 20000, "".join(chr(c) for c in range(1, 0x3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS N_tokens")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs.repartition(3), definition).collect()}
    library = Tokenizer.from_str(definition)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_long_texts_are_parted_where_no_unit_goes_on(definition, monkeypatch):
    monkeypatch.setattr(token_counts, "SECTION", 7)
    rng = random.Random(4)
    counter, library = TokenCounter(definition), Tokenizer.from_str(definition)
    for _ in range(200):
        text = "".join(rng.choice(PARTS) for _ in range(50))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_few_units_are_remembered(definition, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_UNITS", 20)
    counter = TokenCounter(definition)
    text = " ".join(f"word{i % 70} often" for i in range(500)) + " " + "long" * 50
    assert counter.count(text) == own_count(definition, text)
    assert len(counter.known) <= 20 and max(map(len, counter.known)) <= token_counts.LONGEST_KNOWN


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(tokenizer_definition("word_bpe_49k.json"))


def test_empty_table_and_rows_without_an_id(spark, definition):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []
    rows = [(None, "one two"), (1, "one two"), (1, "one two")]
    assert [r.n_tokens for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), definition).collect()] == [2] * 3
