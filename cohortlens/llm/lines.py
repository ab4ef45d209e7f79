"""Quality rules: base measures of a text, and lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .blocks import Keys, bucket_count, finish, pack, totals
from .documents import document_ids, read_documents
from .hashing import (BYTE, SPACE, Text, Words, between, covered, lower_ascii, mix, per_row, powers, running, text_of,
                      windows, within, word_hashes, words_of)

LINES_PER_BYTE = 0.02
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
            "kept boolean, n_common_words long, kept_text string")


def line_starts(text: Text, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word: its first word, and where it starts and ends in the bytes."""
    breaks = np.flatnonzero(text.data == 0x0A)
    line = np.searchsorted(breaks, words.start)
    first = np.flatnonzero(np.r_[True, (np.diff(line) > 0) | (np.diff(words.row) > 0)]) if len(line) else line
    start = np.maximum(np.r_[0, breaks + 1][line[first]], text.offsets[words.row[first]])
    end = np.minimum(np.r_[breaks, len(text.data)][line[first]], text.offsets[words.row[first] + 1])
    return first, start, end


def repeated_in_row(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which have occurred before there."""
    keys = mix(keys ^ powers(int(row[-1]) + 2 if len(row) else 1)[row + 1]) if len(row) else keys
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    again[order] = same[:-1]
    return often, again


def apply_quality_rules(docs: DataFrame, host: str = "source", most_documents: int = 10, least_words: int = 20,
                        least_share: float = 0.2, most_share: float = 0.1) -> DataFrame:
    """``docs`` with base measures, a verdict, and ``kept_text`` without lines that the host repeats.

    Base measures: ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``, words in runs of eight that the text holds twice or more.
    ``base_failed``: fewer than ``least_words`` words, or over 30 % of them repeated.

    Lines are then compared across documents: in lower case, with white space evened
    out. A line that more than ``most_share`` of a host's documents hold goes from all of
    them but that with the smallest ``doc_id``, so one copy of everything stays. Lines in
    ``most_documents`` documents or fewer stay, as a share says little about a tiny host.
    ``n_common_words`` counts the words that go. A document is depleted if less than
    ``least_share`` of its words is left. ``kept`` is false if it is, or if it failed.

    A null text has no words. A null host is a host of its own; a null ``doc_id``
    counts as the largest. Repeated rows count as documents of their own. Columns of
    ``docs`` named like an added one are replaced. ``kept_text`` is the text as it came
    if no line goes.
    """
    buckets = bucket_count(docs, LINES_PER_BYTE)
    packed = pack(docs)

    def host_keys(rows: pa.Table) -> np.ndarray:
        """Hash of each document's host."""
        named = pc.binary_join_element_wise("host", rows.column(host).cast(pa.string()), " ")
        names = text_of(pc.fill_null(named, "none"))
        return mix(between(running(BYTE[names.data]), names.offsets[:-1], names.offsets[1:]))

    def line_keys(rows: pa.Table, text: Text, words: Words, first: np.ndarray) -> np.ndarray:
        """Hash of each line's words together with the host."""
        hashes = running(word_hashes(lower_ascii(text), words))
        return mix(between(hashes, first, np.r_[first[1:], len(words.start)]) + host_keys(rows)[words.row[first]])

    def post_hosts(rows: pa.Table, _: None) -> Keys:
        keys, counts = np.unique(host_keys(rows), return_counts=True)
        return Keys(keys, counts)

    def post(rows: pa.Table, hosts: Keys) -> Keys:
        """Each line once per document, with the number of documents that may hold it."""
        text = text_of(rows.column("text"))
        words = words_of(text)
        first, _, _ = line_starts(text, words)
        keys, row = line_keys(rows, text, words, first), words.row[first]
        order = np.lexsort((row, keys))
        keys, row = keys[order], row[order]
        once = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])]) if len(keys) else order
        keys, row = keys[once], row[once]
        ids, size = document_ids(rows)[row], hosts.counts[np.searchsorted(hosts.keys, host_keys(rows))][row]
        most = np.maximum(most_documents, np.floor(most_share * size)).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return Keys(keys[cuts], np.diff(np.r_[cuts, len(keys)]),
                    np.minimum.reduceat(ids, cuts) if len(cuts) else ids, most[cuts])

    def judge(rows: pa.Table, common: Keys) -> dict[str, pa.Array]:
        n, text = rows.num_rows, text_of(rows.column("text"))
        words = words_of(text)
        first, start, end = line_starts(text, words)
        row = words.row[first]
        n_words = np.bincount(words.row, minlength=n)
        characters = np.r_[0, np.cumsum(~SPACE[text.data] & (text.data & 0xC0 != 0x80))]
        symbols = np.r_[0, np.cumsum(SYMBOLS[text.data])]
        _, again = repeated_in_row(between(running(BYTE[text.data]), start, end), row)
        at, keys = windows(word_hashes(text, words), words.row, 8)
        often, _ = repeated_in_row(keys, words.row[at])
        repeated = per_row(covered(at[often], 8, len(words.row)), words.row, n)
        failed = (n_words < least_words) | (100 * repeated > 30 * n_words)

        keys = line_keys(rows, text, words, first)
        found = within(keys, common.keys)
        owner = common.firsts[np.searchsorted(common.keys, keys[found])]
        gone = found[document_ids(rows)[row[found]] != owner]
        length = np.diff(np.r_[first, len(words.row)])
        common_words = np.bincount(row[gone], length[gone], n).astype(np.int64)
        texts = rows.column("text").to_pylist() if len(gone) else None
        column = rows.column("text").cast(pa.string())
        if len(gone):
            lines = np.zeros(len(text.data) + 1, bool)
            after = np.minimum(end[gone] + 1, text.offsets[row[gone] + 1])
            for a, b in zip(start[gone].tolist(), after.tolist()):
                lines[a:b] = True
            for i in np.unique(row[gone]).tolist():
                a, b = text.offsets[i], text.offsets[i + 1]
                texts[i] = text.data[a:b][~lines[a:b]].tobytes().decode()
            column = pa.array(texts, pa.string())
        return {
            "n_words": pa.array(n_words), "word_chars": pa.array(np.diff(characters[text.offsets])),
            "n_symbols": pa.array(np.diff(symbols[text.offsets])), "n_dup_lines": pa.array(per_row(again, row, n)),
            "n_repeat_words": pa.array(repeated), "base_failed": pa.array(failed),
            "kept": pa.array(~failed & (n_words - common_words >= least_share * n_words)),
            "n_common_words": pa.array(common_words), "kept_text": column,
        }

    hosts = totals(packed, post_hosts, lambda own, total: total.counts, buckets)
    common = totals(packed, post, lambda own, total: total.counts > own.expected, buckets, answers=hosts)
    return finish(packed, common, judge, docs.schema, MEASURES)


def quality_rules(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for each document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source", "kept_text")
