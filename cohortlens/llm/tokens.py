"""Token ids of texts by a word-wise tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .hashing import text_of

MOST_WORDS = 400_000
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'"


def in_parts(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Letters in front and the ASCII punctuation behind them; any other word is whole, with nothing behind it."""
    letters = pc.utf8_rtrim(words, SIGNS)
    plain = pc.utf8_is_alpha(letters)
    first = pc.if_else(plain, pc.ascii_lower(letters), words)
    size, kept = pc.binary_length(words).to_numpy(), pc.binary_length(first).to_numpy()
    whole = text_of(pa.chunked_array([words]))
    behind = np.arange(len(whole.data)) >= np.repeat(whole.offsets[:-1] + kept, size)
    ends = np.r_[0, np.cumsum(size - kept)]
    return first, pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(whole.data[behind]))


class WordEncoder:
    """Ids of whole texts, each distinct word encoded once.

    For tokenizers that drop white space and never join what it separates, the ids of
    a text are those of its words in a row. Letters with ASCII punctuation behind them
    are split once more, as such tokenizers do, so that "word," and "Word" share the
    ids of "word". Known words and their ids stand in two columns, which take a few
    bytes a word. When there are many, only those that came up again are kept, so that
    memory is bounded and frequent words stay.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known, self.ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())
        self.again = np.ones(1, bool)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)  # without places in the text
        return [np.array(one.ids, np.uint32) for one in found]

    def _learn(self, new: pa.Array) -> None:
        """Add words that are not known yet: those of one kind of characters in one text, others each on its own."""
        simple = pc.or_(pc.utf8_is_alpha(new), pc.equal(pc.binary_length(pc.utf8_ltrim(new, SIGNS)), 0))
        plain, others = new.filter(simple).to_pylist(), new.filter(pc.invert(simple)).to_pylist()
        found = []
        if plain:
            ids, = self._encode([" ".join(plain)])
            cuts, data = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), ids.tobytes()
            found = [data[a:b] for a, b in zip([0, *cuts], cuts)] if len(cuts) == len(plain) \
                else [own.tobytes() for own in self._encode(plain)]
        if others:
            found += [own.tobytes() for own in self._encode(others)]
        self.known = pa.concat_arrays([self.known, pa.array(plain + others, pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(found, pa.large_binary())])
        self.again = np.r_[self.again, np.zeros(len(found), bool)]

    def _forget(self) -> None:
        kept = np.flatnonzero(self.again)[:MOST_WORDS // 2]
        self.known, self.ids = self.known.take(pa.array(kept)), self.ids.take(pa.array(kept))
        self.again = np.arange(len(kept)) == 0

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > MOST_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        first, behind = in_parts(words.dictionary)
        parts = pa.concat_arrays([first, behind]).dictionary_encode()
        at = pc.index_in(parts.dictionary, value_set=self.known)
        self.again[at.drop_null().to_numpy()] = True
        if at.null_count:
            self._learn(parts.dictionary.filter(at.is_null()))
            at = pc.index_in(parts.dictionary, value_set=self.known)
        ids = self.ids.take(at).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[:len(first)], ids[len(first):], pa.scalar(b"", pa.large_binary()))
        _, ends, data = ids.take(words.indices).buffers()
        found = np.frombuffer(data or b"", np.uint32)
        bounds = (np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // 4).tolist()
        return [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer's JSON definition."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    return read_tokenizer(name, folder).decode()
