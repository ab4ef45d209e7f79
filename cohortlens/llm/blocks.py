"""Tables in compressed blocks, and totals of hashed keys over all blocks.

Several text operators ask the same kind of question: "which of the hashed keys of
this document also occur elsewhere, how often, and in which document first?" There
are as many keys as words or bytes, so one row per key would cost far more than the
text itself. Here rows travel in blocks of a few megabytes. A block counts its own
keys first and sends each distinct key once; a key is summed in the bucket that its
hash names; and a block gets back only keys whose total says something new. A key
that every document holds therefore costs one entry per block, not one per document.

* ``pack``    -- rows in blocks, every column kept.
* ``totals``  -- blocks post keys, buckets add them up and answer.
* ``finish``  -- rows out of the blocks, each block beside its answers.

Spark partitions and shuffles blocks and buckets; all three steps are deterministic,
so tasks of a lost executor can be run again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .documents import replaced, slices

BLOCK_BYTES = 2 << 20
KEYS_PER_BUCKET = 1 << 20
SENT = "block long, bucket int, keys binary, counts binary, firsts binary, expected binary"
NONE = np.zeros(0, np.uint64)


class Keys(NamedTuple):
    """Distinct hashed keys, sorted, each with a count and, where a step needs them,
    the smallest document id and the count that its sender expects in total."""

    keys: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray | None = None
    expected: np.ndarray | None = None


def pack(rows: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` as (block, rows): compressed blocks of about ``block_bytes`` of ``text``.

    A text is never split: one longer than a block has a block of its own.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for part in slices(batch, text, block_bytes, batch.num_rows):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(part)
                data = sink.getvalue().to_pybytes()
                block = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([data], pa.binary())],
                                                 ["block", "rows"])

    return rows.mapInArrow(blocks, "block long, rows binary")


def unpack(packed: pa.Table) -> pa.Table:
    """The rows of one block; blocks with equal rows share an id and come together."""
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all()
                            for chunk in packed.column("rows").chunks for data in chunk)


def bucket_count(rows: DataFrame, keys_per_byte: float, text: str = "text") -> int:
    """Buckets of about a million keys each, from the measured size of all texts."""
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(size * keys_per_byte / KEYS_PER_BUCKET))


def coded(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes cut to (bucket, 32 bits): half the bytes to send, for steps that only have to rule keys out."""
    low = np.uint64(0xFFFFFFFF)
    return ((((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)) << np.uint64(32)) | (keys & low)


def _bucket_of(keys: np.ndarray, buckets: int, short: bool) -> np.ndarray:
    high = keys >> np.uint64(32)
    return high if short else (high * np.uint64(buckets)) >> np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's codec removes the empty ones."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _write(block: int, found: Keys, buckets: int, short: bool) -> pa.Table:
    """``found``, sorted by key, as a row for each bucket."""
    ids = _bucket_of(found.keys, buckets, short)
    cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]) if len(ids) else np.zeros(1, np.int64)
    sent = found.keys.astype(np.uint32) if short else found.keys
    parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))

    def column(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else _planes(values[a:b]) for a, b in parts], pa.binary())

    return pa.table({
        "block": pa.array([block] * len(parts), pa.int64()),
        "bucket": pa.array(ids[cuts[:-1]].astype(np.int32)),
        "keys": pa.array([sent[a:b].tobytes() for a, b in parts], pa.binary()),
        "counts": column(found.counts.astype(np.uint32)),
        "firsts": column(found.firsts),
        "expected": column(found.expected),
    })


def read_keys(sent: pa.Table | None, short: bool) -> Keys:
    """The keys of some rows, sorted by key."""
    rows = sent.select(["bucket", "keys", "counts", "firsts", "expected"]).to_pylist() if sent is not None else []
    if not rows:
        return Keys(NONE, np.zeros(0, np.uint32), np.zeros(0, np.int64))
    keys = [np.frombuffer(r["keys"], np.uint32 if short else np.uint64).astype(np.uint64) for r in rows]
    if short:
        keys = [k | np.uint64(r["bucket"] << 32) for k, r in zip(keys, rows)]
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")

    def column(name: str, kind: type) -> np.ndarray | None:
        return None if rows[0][name] is None else np.concatenate([_values(r[name], kind) for r in rows])[order]

    return Keys(keys[order], column("counts", np.uint32), column("firsts", np.int64), column("expected", np.uint32))


def totals(packed: DataFrame, post: Callable[[pa.Table, Keys | None], Keys],
           tell: Callable[[Keys, Keys], np.ndarray], buckets: int, short: bool = False,
           answers: DataFrame | None = None, answers_short: bool = False) -> DataFrame:
    """Sum the keys that ``post(rows, answers)`` gives for each block over all blocks.

    ``tell(own, total)`` gives a number for each key of a block. The block gets back
    that number, in place of a count, and the smallest document id, but hears nothing
    of keys with 0. ``short`` keys are values of ``coded``.
    ``answers`` are those of an earlier call, handed to ``post``.
    """

    def send(key: tuple, rows: pa.Table, heard: pa.Table | None = None) -> pa.Table:
        found = post(unpack(rows), None if heard is None else read_keys(heard, answers_short))
        return _write(key[0].as_py(), found, buckets, short)

    def add_up(key: tuple, sent: pa.Table) -> pa.Table:
        answer = []
        rows = [(r["block"], read_keys(sent.slice(i, 1), short)) for i, r in
                enumerate(sent.select(["block"]).to_pylist())]
        keys = np.concatenate([own.keys for _, own in rows])
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        group = np.empty(len(keys), np.int64)
        group[order] = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
        counts = np.add.reduceat(np.concatenate([own.counts for _, own in rows])[order].astype(np.int64), starts)
        counts = np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)
        firsts = None
        if rows[0][1].firsts is not None:
            firsts = np.minimum.reduceat(np.concatenate([own.firsts for _, own in rows])[order], starts)
        at = 0
        for block, own in rows:
            mine = group[at:at + len(own.keys)]
            at += len(own.keys)
            total = Keys(own.keys, counts[mine], None if firsts is None else firsts[mine])
            says = np.asarray(tell(own, total), np.uint32)
            told = np.flatnonzero(says)
            if len(told):
                known = Keys(own.keys[told], says[told], None if firsts is None else total.firsts[told])
                answer.append(_write(block, known, buckets, short))
        empty = _write(0, Keys(NONE, np.zeros(0, np.uint32)), buckets, short)
        return pa.concat_tables([empty, *answer])

    blocks = packed.groupBy("block")
    if answers is None:
        sent = blocks.applyInArrow(lambda key, rows: send(key, rows), SENT)
    else:
        sent = blocks.cogroup(answers.groupBy("block")).applyInArrow(
            lambda key, rows, heard: send(key, rows, heard), SENT)
    return sent.groupBy("bucket").applyInArrow(lambda key, rows: add_up(key, rows), SENT)


def finish(packed: DataFrame, answers: DataFrame, work: Callable[[pa.Table, Keys], dict[str, pa.Array]],
           rows: StructType, added: str, short: bool = False) -> DataFrame:
    """The packed rows with the columns ``added`` that ``work(rows, answers)`` gives for each block.

    ``rows`` is the schema of what was packed. An added column takes the place of
    one of the same name (in any case of letters).
    """
    new = StructType.fromDDL(added)
    kept, schema = replaced(rows, new)

    def run(key: tuple, block: pa.Table, heard: pa.Table) -> pa.Table:
        table = unpack(block)
        made = work(table, read_keys(heard, short))
        return pa.table([*(table.column(f.name) for f in kept), *(made[f.name] for f in new)], names=schema.names)

    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda key, block, heard: run(key, block, heard), schema)
