"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import ensure_checkpoint_dir

from .documents import LARGEST, read_documents, slices
from .hashing import text_of
from .tokens import tokenizer_definition, word_encoder

ITEMS_TOGETHER = 8192


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length, longest first, each into the fullest bin that still has room."""
    bins, rooms, free, used = np.zeros(len(lengths), np.int64), {}, 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        bins[i] = own
        if room > size:
            rooms.setdefault(room - size, []).append(own)
            free |= 1 << (room - size)
    return bins


def portions(lengths: np.ndarray, own: np.ndarray) -> dict[int, tuple[int, ...]]:
    """For each total length that one or two of the documents ``own`` have, such documents."""
    own = own[np.argsort(lengths[own], kind="stable")]
    size = lengths[own]
    # a third document of one length adds no new total
    some = own[np.r_[True, True, size[2:] != size[:-2]][:len(own)]].tolist()
    found = {int(lengths[i]): (i,) for i in some}
    for i, j in combinations(some, 2):
        found.setdefault(int(lengths[i] + lengths[j]), (i, j))
    return found


def exchanged(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty the emptiest bins by exchanges with fuller ones that still have room.

    One document moves over, or one or two go over for one that comes back. Of all
    exchanges the one is made that adds most to the sum of squared fills, which no
    exchange lowers, until the bin is empty or nothing fits. It ends when as few bins
    are left as the total length needs, or when each underfull bin had its turn.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    in_use = int((fill > 0).sum())
    loose = np.flatnonzero(fill[bins] < capacity)
    for giver in np.argsort(fill, kind="stable").tolist():
        if in_use <= fewest:
            break
        while 0 < fill[giver] < capacity:
            own = loose[bins[loose] == giver]
            others = loose[(bins[loose] != giver) & (fill[bins[loose]] >= fill[giver]) & (fill[bins[loose]] < capacity)]
            if not len(others):
                break
            room, best = capacity - fill[bins[others]], (0, None, None, None)
            ahead = fill[bins[others]] - fill[giver]
            for size, go in portions(lengths, own).items():
                for back, gain in ((None, np.full(len(others), size)), (others, size - lengths[others])):
                    worth = np.where((gain > 0) & (gain <= room), gain * (ahead + gain), 0)
                    at = int(np.argmax(worth))
                    if worth[at] > best[0]:
                        best = (int(worth[at]), go, None if back is None else others[at], int(bins[others[at]]))
            if best[1] is None:
                break
            _, go, back, taker = best
            bins[list(go)] = taker
            if back is not None:
                bins[back] = giver
            moved = int(lengths[list(go)].sum()) - (0 if back is None else int(lengths[back]))
            fill[taker] += moved
            fill[giver] -= moved
        in_use = int((fill > 0).sum())
    return bins


def pack_lengths(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``: their sequence and their place there.

    Each length must be between 1 and ``capacity``. Items are dealt out at random to
    groups of about 8,000, which are packed on their own by best fit and then by
    exchanges; a group wastes part of one sequence at most more than all together.
    """
    groups = max(1, items.count() // ITEMS_TOGETHER)
    schema = StructType([*items.schema, *StructType.fromDDL("sequence_id long, offset long")])

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("_group")
        lengths = rows.column(length).to_numpy().astype(np.int64)
        bins = exchanged(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = before - np.repeat(before[first], np.diff(np.r_[np.flatnonzero(first), len(order)]))
        rows = rows.take(pa.array(order))
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins[order])).append_column(
            "offset", pa.array(offset))

    dealt = items.withColumn("_group", F.pmod(F.xxhash64(*items.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(lambda key, rows: fill(key, rows), schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end``, cut only if over ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20, 4096):
                text = text_of(pa.chunked_array([part.column("text")]))
                data, ends, out = text.data.tobytes(), text.offsets.tolist(), []
                ids = encoder.encode([data[a:b] for a, b in zip(ends[:-1], ends[1:])])
                for doc, own in zip(part.column("doc_id").to_pylist(), ids):
                    own = np.append(own, np.uint32(end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        held = own[start:start + capacity]
                        out.append((doc, piece, start, len(held), zlib.crc32(held.tobytes())))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *(pa.int64(),) * 3))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LARGEST)).alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Where each piece of each document goes in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer as ``WordEncoder`` takes it. A
    document is its ids and the id ``end``; a null or empty text is ``end`` alone. Only
    a document over ``capacity`` is cut, its last piece being what is left. A null
    ``doc_id`` becomes the largest long. Repeated rows are packed each on their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return pack_lengths(token_pieces(docs, tokenizer, capacity, end).checkpoint(), capacity)


def packed_sequences(spark, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_definition("word_bpe_49k.json"))
