"""Pieces against the model's own library, on texts made up for the tests."""

import os
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from cohortlens.llm import pieces as module
from cohortlens.llm.pieces import PieceTransducer, check_pieces, encode_pieces
from cohortlens.llm.tokens import read_tokenizer

NAME = "piece_bpe_32k.model"


def odd_texts():
    rng = random.Random(4)
    parts = ["hello", "the", "Über", "ﬁ", "漢字", "\n", "\t", "  ", "   ", "x" * 9, "aaaa", "1234567", "é", "<s>", "!?!!",
             "thththe", "erandtion", "\x00", "▁", "🙂", "ouelleaux", "=====", "naïve"]
    return ["".join(rng.choice(parts) + rng.choice(["", " ", ""]) for _ in range(rng.randrange(50))) for _ in range(500)] \
        + [" " * n + "a" for n in range(40)] + [" " * n for n in range(40)] + ["ab" * 3000]


def test_shortest_paths_are_the_models_segmentation():
    model = read_tokenizer(NAME)
    library, machine = SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    wrong = [t for t in odd_texts() if machine.encode(t).tolist() != library.encode(t)]
    assert wrong == []
    assert all(machine.decode(machine.encode(t)) == t.replace("▁", " ") for t in odd_texts())


def test_long_texts_without_spaces_are_solved_in_windows(monkeypatch):
    model = read_tokenizer(NAME)
    library, machine = SentencePieceProcessor(model_proto=model), PieceTransducer(model)
    monkeypatch.setattr(module, "WINDOW", 50)
    monkeypatch.setattr(module, "MOST_PAIRS", 1000)
    monkeypatch.setattr(module, "MOST_BYTES", 10_000)
    rng = random.Random(6)
    texts = ["".join(rng.choice(["the", "漢", "字", "aaa", "erand", "0", "=", "é", "ing"]) for _ in range(n)) for n in range(0, 3000, 60)]
    assert [t for t in texts + ["a" * 2001, "=" * 777] if machine.encode(t).tolist() != library.encode(t)] == []
    assert len(machine.follows) <= 1000 and machine.held <= 10_000


def test_other_models_are_refused(monkeypatch):
    monkeypatch.setattr(module, "UNIT", re.compile(".", re.S))  # stands for a model that cuts texts elsewhere
    with pytest.raises(ValueError, match="byte-pair"):
        PieceTransducer(read_tokenizer(NAME))


def test_tables_with_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    model = read_tokenizer(NAME)
    got = {r.doc_id: r.pieces for r in encode_pieces(docs, model).collect()}
    assert got == {1: SentencePieceProcessor(model_proto=model).encode("a b"), 2: None, 3: []}
    assert [(r.n_pieces, r.restored) for r in check_pieces(docs, model).orderBy("doc_id").collect()] == [
        (2, True), (0, True), (0, True)]
    assert check_pieces(docs.limit(0), model).collect() == [] and os.path.isabs(os.environ["TOKENIZER_DIR"])
