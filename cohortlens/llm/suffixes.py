"""Repeated byte strings: remove bytes that a document shares with one of a smaller id."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import Keys, bucket_count, coded, finish, pack, totals
from .documents import document_ids, read_documents
from .hashing import BYTE, Text, between, covered, mix, per_row, running, text_of, within

ANCHORS_PER_BYTE = 0.08


def smallest_in_run(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def distinct(keys: np.ndarray, ids: np.ndarray, expected: np.ndarray | None = None) -> Keys:
    """Each key once, with how often it occurs and the smallest document id."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    if not len(cuts):
        return Keys(keys, np.zeros(0, np.uint32), ids, expected)
    return Keys(keys[cuts], np.diff(np.r_[cuts, len(keys)]), np.minimum.reduceat(ids, cuts),
                None if expected is None else expected[order][cuts])


class Runs(NamedTuple):
    """Strings that start one after the other in one text and share their least q-gram."""

    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    row: np.ndarray


def remove_shared_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``. Strings never cross documents and
    are judged on the texts as they came. ``n_spans`` counts maximal removed runs.

    The method files strings in buckets by a q-gram, q being half of ``length``. A bucket
    with one string is final. The others are split at once by a hash of all ``length``
    bytes, so strings share a bucket only if they are equal. As buckets are named by a
    hash of the string they stand for, each task names them alike and no ranks are sent.

    Two things keep the buckets few. Each string is filed under its least q-gram, which
    is the same wherever the string occurs, and not under every one. And strings that
    start one after the other with the same least q-gram form a run, which is refined as
    a whole first. If all places with a q-gram have the same run around it, as inside
    copies, its strings need no buckets of their own; the result for the run is reused.

    A null text counts as empty; a null ``doc_id`` counts as the largest. Rows that
    share a ``doc_id`` don't remove each other's bytes. Columns of ``docs`` named like
    an added one are replaced. Strings are equal if their 64-bit bucket names are.
    """
    if length < 2:
        raise ValueError("a string needs two bytes or more")
    gram = (length + 1) // 2
    buckets = bucket_count(docs, ANCHORS_PER_BYTE)
    packed = pack(docs)

    def runs_of(text: Text, total: np.ndarray) -> Runs:
        spare = np.diff(text.offsets) - length + 1
        long = np.flatnonzero(spare > 0)
        if not len(long):
            return Runs(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        counts = spare[long]
        start = np.arange(counts.sum()) + np.repeat(text.offsets[long] - np.r_[0, np.cumsum(counts)[:-1]], counts)
        at = np.arange(len(total) - gram)
        least = smallest_in_run(between(total, at, at + gram), length - gram + 1)[start]
        new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(start) > 1)])
        # least hashes are small numbers, which would crowd in the first buckets
        return Runs(start[new], np.diff(np.r_[new, len(start)]), mix(least[new]),
                    np.searchsorted(text.offsets, start[new], "right") - 1)

    def run_names(total: np.ndarray, runs: Runs) -> np.ndarray:
        return ~between(total, runs.start, runs.start + runs.count + length - 1)

    def strings(runs: Runs, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and text of each string of some runs."""
        count = runs.count[some]
        start = np.arange(count.sum()) + np.repeat(runs.start[some] - np.r_[0, np.cumsum(count)[:-1]], count) \
            if len(some) else np.zeros(0, np.int64)
        return start, np.repeat(runs.row[some], count)

    def load(rows: pa.Table) -> tuple[Text, np.ndarray, Runs, np.ndarray]:
        text = text_of(rows.column("text"))
        total = running(BYTE[text.data])
        return text, total, runs_of(text, total), document_ids(rows)

    def first_buckets(rows: pa.Table, _: None) -> Keys:
        _, _, runs, ids = load(rows)
        found = distinct(coded(runs.gram, buckets), ids[runs.row])
        return Keys(found.keys, found.counts)

    def shared_grams(own: Keys, total: Keys) -> np.ndarray:
        return np.where(total.counts > 1, total.counts, 0)

    def run_buckets(rows: pa.Table, grams: Keys) -> Keys:
        _, total, runs, ids = load(rows)
        keys = coded(runs.gram, buckets)
        some = within(keys, grams.keys)
        places = grams.counts[np.searchsorted(grams.keys, keys[some])] if len(some) else np.zeros(0, np.uint32)
        runs = Runs(*(x[some] for x in runs))
        return distinct(run_names(total, runs), ids[runs.row], places)

    def settled(own: Keys, total: Keys) -> np.ndarray:
        """Bit 1: the smallest id decides. Bit 2: other runs share the q-gram, so strings are to be compared."""
        return ((own.counts > 1) | (total.firsts < own.firsts)) + 2 * (total.counts < own.expected)

    def string_buckets(rows: pa.Table, known: Keys) -> Keys:
        _, total, runs, ids = load(rows)
        names = run_names(total, runs)
        some = within(names, known.keys)
        at = np.searchsorted(known.keys, names[some])
        unsettled = (known.counts[at] >= 2) & ((known.counts[at] == 2) | (known.firsts[at] >= ids[runs.row[some]]))
        start, row = strings(runs, some[unsettled])
        return distinct(between(total, start, start + length), ids[row])

    def of_smaller(own: Keys, total: Keys) -> np.ndarray:
        return (own.counts > 1) | (total.firsts < own.firsts)

    def cut(rows: pa.Table, repeats: Keys) -> dict[str, pa.Array]:
        text, total, runs, ids = load(rows)
        n, gone = rows.num_rows, np.zeros(len(text.data), bool)
        if len(repeats.keys):
            def later(names: np.ndarray, row: np.ndarray) -> np.ndarray:
                found = within(names, repeats.keys)
                at = np.searchsorted(repeats.keys, names[found])
                return found[(repeats.counts[at] & 1 > 0) & (ids[row[found]] > repeats.firsts[at])]

            whole = later(run_names(total, runs), runs.row)
            start, row = strings(runs, np.arange(len(runs.start)))
            single = start[later(between(total, start, start + length), row)]
            gone = covered(np.r_[strings(runs, whole)[0], single], length, len(text.data))
        removed = per_row(gone, text.row, n) if gone.any() else np.zeros(n, np.int64)
        opens = gone & ~np.r_[False, gone[:-1]]
        inner = text.offsets[:-1][np.diff(text.offsets) > 0]
        opens[inner] = gone[inner]
        data, ends = text.data.tobytes(), text.offsets.tolist()
        kept = [text.data[a:b][~gone[a:b]].tobytes() if some else data[a:b]
                for a, b, some in zip(ends[:-1], ends[1:], removed.tolist())]
        return {"n_bytes": pa.array(np.diff(text.offsets)), "n_removed": pa.array(removed.astype(np.int64)),
                "n_spans": pa.array(per_row(opens, text.row, n).astype(np.int64)), "kept": pa.array(kept, pa.binary())}

    grams = totals(packed, first_buckets, shared_grams, buckets, short=True)
    runs = totals(packed, run_buckets, settled, buckets, answers=grams, answers_short=True)
    repeats = totals(packed, string_buckets, of_smaller, buckets, answers=runs)
    return finish(packed, runs.unionByName(repeats), cut, docs.schema,
                  "n_bytes long, n_removed long, n_spans long, kept binary")


def shared_bytes(spark, tables_dir: str) -> DataFrame:
    """Bytes removed from each document as shared with a smaller id, and a digest of what is left."""
    done = remove_shared_bytes(read_documents(spark, tables_dir).select("doc_id", "text"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
