"""Token counts of texts by byte-pair merging, without making the tokens."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .documents import add_columns, read_documents
from .tokens import tokenizer_definition

# how byte-level tokenizers part a text: letters, contractions, digits, other signs, white space
UNITS = regex.compile(r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"\S(?=\s)")
SECTION = 1 << 18
MOST_UNITS, LONGEST_KNOWN = 400_000, 32
PLACE = (1 << 40) - 1


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unseen = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(unseen)) for b in range(256)]


class UnitCounts(dict):
    """Tokens of each short unit met lately; a long one is counted anew each time.

    When there are many, those not used since the last time are forgotten, so that
    memory is bounded and frequent units stay known.
    """

    def __init__(self, count):
        super().__init__()
        self.count, self.older = count, {}

    def __missing__(self, unit: str) -> int:
        tokens = self.older.get(unit) or self.count(unit)
        if len(unit) <= LONGEST_KNOWN:
            if len(self) >= MOST_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of a byte-level byte-pair tokenizer, given its JSON definition.

    A unit starts as one symbol for each byte. The symbols form a linked list, and a
    heap holds all neighbours that the tokenizer can merge, the lowest rank first and,
    within a rank, from left to right. Each merge leaves one symbol less.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, split, added = rules["model"], rules["pre_tokenizer"] or {}, rules["added_tokens"]
        if (model["type"] != "BPE" or rules["normalizer"] or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split.get("use_regex", True) or model.get("ignore_merges")
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("not a plain byte-level byte-pair tokenizer")
        symbols = model["vocab"]
        self.symbols = [symbols[letter] for letter in byte_letters()]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {symbols[a] << 32 | symbols[b]: rank << 40 for rank, (a, b) in enumerate(merges)}
        self.merged = [symbols[a + b] for a, b in merges]
        self.library = Tokenizer.from_str(definition)
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.known, self.assigned = UnitCounts(self.unit_tokens), set()

    def unit_tokens(self, unit: str) -> int:
        """Tokens of one unit. Heap entries are a merge and, in their low bits, the place of its left symbol."""
        merge, merged = self.merges.get, self.merged
        parts = [self.symbols[byte] for byte in unit.encode()]
        tokens, end, heap = len(parts), len(parts), []
        for i in range(end - 1):
            found = merge(parts[i] << 32 | parts[i + 1])
            if found is not None:
                heap.append(found | i)
        if not heap:
            return tokens
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while heap:
            lowest = heappop(heap)
            i = lowest & PLACE
            j, symbol = after[i], parts[i]
            if j == end or symbol < 0 or merge(symbol << 32 | parts[j]) != lowest ^ i:
                continue  # one of the two has been merged with another symbol since
            parts[i] = symbol = merged[lowest >> 40]
            parts[j] = -1
            tokens -= 1
            after[i] = j = after[j]
            before[j] = i
            if j < end:
                found = merge(symbol << 32 | parts[j])
                if found is not None:
                    heappush(heap, found | i)
            j = before[i]
            if j >= 0:
                found = merge(parts[j] << 32 | symbol)
                if found is not None:
                    heappush(heap, found | j)
        return tokens

    def units(self, text: str) -> Iterator[list[str]]:
        """The text's units, a section at a time; no unit goes on from a word into white space.

        Libraries know different versions of Unicode. If a text has a character that
        Python's doesn't know yet, the tokenizer itself says what is a letter.
        """
        if not text.isascii():
            new = set(text) - self.assigned
            if any(unicodedata.category(c) == "Cn" for c in new):
                yield [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
                return
            self.assigned |= new
        start = 0
        while start < len(text):
            found = WORD_END.search(text, start + SECTION)
            end = found.end() if found else len(text)
            yield UNITS.findall(text, start, end)
            start = end

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added token's name inside it is one token."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.known.__getitem__, units)) for part in parts for units in self.units(part))


_counters: dict[str, TokenCounter] = {}


def token_counter(definition: str) -> TokenCounter:
    """The counter of this Python process for a tokenizer's JSON definition."""
    if definition not in _counters:
        _counters.clear()
        _counters[definition] = TokenCounter(definition)
    return _counters[definition]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text.

    ``tokenizer`` is the JSON text of a byte-level byte-pair tokenizer; others are
    refused. A null or empty text has no tokens. Every row is counted on its own, also
    if it is repeated or has no id. A column of ``docs`` named ``n_tokens`` is replaced.
    """
    TokenCounter(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counter = token_counter(shared.value)
        return {"n_tokens": pa.array([counter.count(t or "") for t in batch.column("text").to_pylist()], pa.int64())}

    return add_columns(docs, "n_tokens long", count)


def document_token_counts(spark, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counted = count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"),
                           tokenizer_definition("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
