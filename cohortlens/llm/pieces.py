"""Encode texts into the pieces of a sentence-piece model, and decode them, by finite-state transduction."""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from .documents import add_columns, read_documents
from .tokens import read_tokenizer

MOST_BYTES = 160 << 20  # of remembered units
MOST_PAIRS = 500_000
WINDOW = 1 << 16
UNIT = re.compile("▁*[^▁]+|▁+")
PROBE = "  The ﬁrst  Ａ①² cafe\u0301\tis\u00a0OPEN,\u200b unbelievably…\n 12345 "  # what normalisers like to change


class PieceTransducer:
    """A byte-pair model as a weighted transducer from text to piece ids.

    It is composed of a normaliser (a space in front, and every space as "▁"), an arc
    for each piece, and arcs that spell a character without a piece in bytes. An arc
    may follow another at weight 0 if the model keeps those two pieces apart when it
    meets them side by side, and at infinite weight if it would join them or cut them
    elsewhere. In the tropical semiring, the shortest path through the composition
    with a text is then the model's own segmentation, and no other path is finite.
    Pieces never go on past a "▁" within, so a text's units are solved on their own
    and remembered. What is remembered is bounded in bytes, and a long unit is solved in
    windows, so memory stays the same however long a text goes on without a space.

    Models with another normaliser, or of another kind, are refused.
    """

    def __init__(self, model: bytes):
        found = SentencePieceProcessor(model_proto=model)
        ids = range(found.get_piece_size())
        self.bytes = {int(found.id_to_piece(i)[3:5], 16): i for i in ids if found.is_byte(i)}
        self.ids = {found.id_to_piece(i): i for i in ids
                    if not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i))}
        self.scores = {piece: found.get_score(i) for piece, i in self.ids.items()}
        self.text = {i: piece.replace("▁", " ").encode() for piece, i in self.ids.items()}
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.ends = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.units: dict[str, bytes] = {}
        self.held = 0
        self.longest = max(map(len, self.ids))
        if len(self.bytes) != 256 or self.encode(PROBE).tolist() != found.encode(PROBE):
            raise ValueError("not a byte-pair model with byte fallback that leaves texts as they are")

    def _apart(self, left: str, right: str) -> bool:
        """Whether joining the best neighbours again and again ends in just these two pieces."""
        parts = list(left + right)
        while True:
            best = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                       default=(-np.inf, 0))
            if best[0] == -np.inf:
                return parts == [left, right]
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def _walk(self, text: str, last: list[str]) -> None:
        """Go on to the end of ``text``; ``last`` holds the piece that the one finite path takes to each place."""
        ids, ends, follows = self.ids, self.ends, self.follows
        for end in range(len(last), len(text) + 1):
            start, piece = end - 1, text[end - 1]
            while True:
                if piece in ids or start == end - 1:
                    before = last[start]
                    free = not before or follows.get((before, piece))
                    if free is None:
                        if len(follows) >= MOST_PAIRS:
                            follows.clear()
                        free = follows[before, piece] = self._apart(before, piece)
                    if free:
                        last.append(piece)
                        break
                start -= 1
                piece = text[start:end]
                if start < 0 or piece not in ends:
                    raise ValueError(f"no path through {text[:end]!r}")

    def _shortest_path(self, unit: str) -> bytes:
        """Ids along the one finite path, fixed window by window as far as all ways onward share it."""
        found, last, begin = [], [""], 0
        for upto in range(WINDOW, len(unit) + WINDOW, WINDOW):
            text = unit[begin:upto]
            self._walk(text, last)
            end = len(text)
            if upto < len(unit):
                places = set(range(max(0, end - self.longest), end + 1))
                while len(places) > 1:
                    end = max(places)
                    places.remove(end)
                    places.add(end - len(last[end]))
                end = places.pop()
            path, place = [], end
            while place:
                path.append(last[place])
                place -= len(last[place])
            ids = []
            for piece in reversed(path):
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
            found.append(array("i", ids).tobytes())
            last, begin = last[end:], begin + end
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        units = UNIT.findall("▁" + text.replace(" ", "▁"))
        for unit in set(units).difference(self.units):
            path = self.units[unit] = self._shortest_path(unit)
            self.held += 200 + 4 * len(unit) + len(path)
        ids = np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32)
        if self.held > MOST_BYTES:
            self.units.clear()
            self.held = 0
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode(errors="replace")[1:]


_transducers: dict[bytes, PieceTransducer] = {}


def piece_transducer(model: bytes) -> PieceTransducer:
    """The transducer of this Python process for a model's bytes."""
    if model not in _transducers:
        _transducers.clear()
        _transducers[model] = PieceTransducer(model)
    return _transducers[model]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text; a null text has null, an empty one none.

    ``model`` holds the bytes of a byte-pair model with byte fallback. A column of
    ``docs`` named like the added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        machine = piece_transducer(shared.value)
        return {"pieces": pa.array([None if t is None else machine.encode(t) for t in batch.column("text").to_pylist()],
                                   pa.list_(pa.int32()))}

    return add_columns(docs, "pieces array<int>", encode)


def check_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, restored): count and checksum of each text's ids, and whether they decode to it.

    "▁" in a text comes back as a space, as in the model itself. A null text has no
    pieces and counts as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        machine = piece_transducer(shared.value)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        found = [machine.encode(t) for t in texts]
        return {"n_pieces": pa.array(list(map(len, found)), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in found], pa.int64()),
                "restored": pa.array([machine.decode(ids) == t.replace("▁", " ") for ids, t in zip(found, texts)])}

    return add_columns(docs.select("doc_id", "text"), "n_pieces long, ids_crc32 long, restored boolean",
                       encode).drop("text")


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """Pieces of every document, checked by decoding them."""
    return check_pieces(read_documents(spark, tables_dir), read_tokenizer("piece_bpe_32k.model"))
