"""Repeated passages: remove words that a document shares with an earlier place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import Keys, bucket_count, coded, finish, pack, totals
from .documents import document_ids, read_documents
from .hashing import covered, per_row, text_of, windows, within, word_hashes, words_of

WORDS_PER_BYTE = 0.2


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    A word goes if it lies in ``window`` consecutive words that also start earlier: in
    a document with a smaller ``doc_id``, or further up in the same one. All windows
    are judged on the texts as they came. ``kept`` is the text as it came but for removed
    words and the white space behind each.

    The method is fixed-block anchors. Each text is cut into blocks of half a window,
    which are the reference: any repeated window holds a whole block of the place that
    it repeats. Every rolling run of that many words probes the reference. Around each
    hit, the windows that contain it are compared by a hash of all their words, so
    that hits grow to maximal exact repeats.

    A null or empty text has no words and an empty ``kept``. A null ``doc_id`` counts
    as the largest. Rows that share a ``doc_id`` never remove each other's words.
    Columns of ``docs`` named like an added one are replaced. Windows are equal if
    their 64-bit hashes are.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    block = (window + 1) // 2
    buckets = bucket_count(docs, WORDS_PER_BYTE)
    packed = pack(docs)

    def hashed(rows: pa.Table) -> tuple:
        text = text_of(rows.column("text"))
        words = words_of(text)
        return text, words, word_hashes(text, words)

    def probes(rows: pa.Table, _: None) -> Keys:
        _, words, hashes = hashed(rows)
        start, keys = windows(hashes, words.row, block)
        first = np.searchsorted(words.row, words.row[start])
        is_reference = (start - first) % block == 0
        keys = coded(keys, buckets)
        order = np.argsort(keys)
        keys = keys[order]
        cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        if not len(cuts):
            return Keys(keys, np.zeros(0, np.uint32))
        times = np.diff(np.r_[cuts, len(keys)])
        return Keys(keys[cuts], np.where(np.logical_or.reduceat(is_reference[order], cuts), times, 0))

    def hits_elsewhere(own: Keys, total: Keys) -> np.ndarray:
        """There is a reference block, and it isn't just this very place."""
        return (total.counts > 0) & ((own.counts == 0) | (total.counts > 1))

    def extended(rows: pa.Table, hits: Keys) -> Keys:
        _, words, hashes = hashed(rows)
        start, keys = windows(hashes, words.row, block)
        found = start[within(coded(keys, buckets), hits.keys)]
        start, keys = windows(hashes, words.row, window)
        reach = window - block
        around = covered(found, reach + 1, len(hashes) + reach + 1)[reach:] if len(found) else np.zeros(1, bool)
        inside = np.flatnonzero(around[start]) if len(found) else np.zeros(0, np.int64)
        ids = document_ids(rows)[words.row[start[inside]]]
        order = np.argsort(keys[inside])
        keys, ids = keys[inside][order], ids[order]
        cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        if not len(cuts):
            return Keys(keys, np.zeros(0, np.uint32), ids)
        return Keys(keys[cuts], np.diff(np.r_[cuts, len(keys)]), np.minimum.reduceat(ids, cuts))

    def starts_earlier(own: Keys, total: Keys) -> np.ndarray:
        return (own.counts > 1) | (total.firsts < own.firsts)

    def cut(rows: pa.Table, repeats: Keys) -> dict[str, pa.Array]:
        text, words, hashes = hashed(rows)
        start, keys = windows(hashes, words.row, window)
        found = within(keys, repeats.keys)
        start, keys = start[found], keys[found]
        row = words.row[start]
        later = document_ids(rows)[row] > repeats.firsts[np.searchsorted(repeats.keys, keys)]
        order = np.lexsort((start, row, keys))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
        gone = covered(start[later | again], window, len(hashes))
        n = rows.num_rows
        cut = np.zeros(len(text.data) + 1, np.int32)
        until = np.minimum(np.r_[words.start[1:], len(text.data)], text.offsets[words.row + 1])
        cut[words.start[gone]] += 1
        np.subtract.at(cut, until[gone], 1)
        left = np.cumsum(cut[:-1]) == 0
        offsets = np.r_[0, np.cumsum(left)][text.offsets]
        kept = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(text.data[left]))
        return {"n_words": pa.array(np.bincount(words.row, minlength=n)),
                "n_removed": pa.array(per_row(gone, words.row, n).astype(np.int64)), "kept": kept.cast(pa.string())}

    hits = totals(packed, probes, hits_elsewhere, buckets, short=True)
    repeats = totals(packed, extended, starts_earlier, buckets, answers=hits, answers_short=True)
    return finish(packed, repeats, cut, docs.schema, "n_words long, n_removed long, kept string")


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """Words removed from each document as repeats, and a digest of what is left."""
    done = remove_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
