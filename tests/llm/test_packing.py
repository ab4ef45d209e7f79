"""Packing: ids as the tokenizer gives them, gapless sequences, and few of them."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortlens.llm import tokens
from cohortlens.llm.packing import best_fit, exchanged, pack_documents, portions
from cohortlens.llm.tokens import WordEncoder, tokenizer_definition

NAME = "word_bpe_49k.json"


def odd_texts():
    """Made-up texts with contractions, marks, special strings and rare letters."""
    rng = random.Random(2)
    parts = ["It's", "we'll've", "Über,", "ΣΑΣ.", "İstanbul", "éa", "́x", "12a3", "a b", "<|endoftext|>",
             "end<|endoftext|>x", "漢字。", "...", "don't'", "ab\x1ccd", "naïve!?", "x_y", "½", "ﬁn", "The", "THE,", "'s"]
    return [" \n".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(60)] + ["", " "]


def test_word_by_word_gives_the_ids_of_whole_texts():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    texts = odd_texts()
    got = WordEncoder(tokenizer_definition(NAME)).encode([t.encode() for t in texts])
    assert [x.tolist() for x in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_encoded_together():
    encoder, calls = WordEncoder(tokenizer_definition(NAME)), []

    class Counted:
        def __getattr__(self, name, whole=encoder.tokenizer):
            calls.append(name)
            return getattr(whole, name)

    encoder.tokenizer = Counted()
    encoder.encode([b"3.5 x_y 12a3 10-20 1999 The sea"])
    assert len(calls) == 2  # plain words, and all others


def test_known_words_take_few_bytes():
    encoder = WordEncoder(tokenizer_definition(NAME))
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(20_000)]  # made up for the test
    text = " ".join(w + sign for w in words for sign in ("", ".", ",", "!")).encode()
    held = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode([text])
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - held
    tracemalloc.stop()
    assert taken < 100 * len(words)


def test_frequent_words_stay_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 40)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    encoder = WordEncoder(tokenizer_definition(NAME))
    for i in range(20):
        text = f"The sea, {' '.join(f'x{i}y{k}' for k in range(15))}"
        assert encoder.encode([text.encode()])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 60 and {"the", "sea", ","} <= set(encoder.known.to_pylist())


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(7)
    texts = odd_texts() + [None, "sea " * 5000] + ["of the sea " * rng.randrange(200) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = pack_documents(docs, tokenizer_definition(NAME), capacity=512).collect()
    whole, pieces, sequences = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME)), defaultdict(list), \
        defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        expected = [(i, s, len(ids[s:s + 512]), zlib.crc32(np.array(ids[s:s + 512], "<u4").tobytes()))
                    for i, s in enumerate(range(0, len(ids), 512))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc]) == expected
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)]).tolist()]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= sum(r.length for r in rows) / 512 + 2


def test_exchanges_save_bins_that_best_fit_needs():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit: 6+4, 5+5, 4+3+3
    assert len(set(exchanged(lengths, best_fit(lengths, 10), 10))) == 3
    lengths, bins = np.array([6, 1, 4, 9]), np.array([0, 0, 1, 2])  # 4 for 1, then 1 moves
    assert len(set(exchanged(lengths, bins, 10))) == 2
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 100, 300)
        before = best_fit(lengths, 100)
        after = exchanged(lengths, before, 100)
        assert np.bincount(after, lengths).max() <= 100 and len(set(after)) <= len(set(before))


def test_exchanges_go_on_after_a_bin_is_full():
    lengths, bins = np.array([4, 5, 5, 5, 1, 6]), np.array([0, 1, 4, 2, 0, 3])
    assert len(set(exchanged(lengths, bins, 10))) == 3
    assert set(portions(np.arange(1, 41), np.arange(40))) == set(range(1, 80))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, length int")
    assert pack_documents(docs, tokenizer_definition(NAME)).collect() == []
