"""Phrases whose words stand together more often than chance would put them, for each language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

from .blocks import bucket_count
from .documents import read_documents, slices
from .hashing import BYTE, Text, Words, between, mix, running, text_of, words_of

WINDOWS_PER_BYTE = 0.1
BLOCK_BYTES = 8 << 20
TOGETHER_BYTES = 4 << 20
SPREAD = 16
PARTS = pa.schema({"lang": pa.string(), "bucket": pa.int32(), "windows": pa.int32(), "size": pa.int32(),
                   "words": pa.binary(), "numbers": pa.binary(), "times": pa.binary()})
CANDIDATES_TOGETHER = 1 << 17
BREAK = 0x0A
# A-Z in lower case; each sign that ends a piece as a line feed
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A"):ord("Z") + 1] += 32
PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK


def words_in_pieces(rows: pa.Table) -> tuple[Text, Words, np.ndarray]:
    """Plain text, its words, and a number for the piece that each word is in."""
    text = text_of(rows.column("text"))
    text = Text(PLAIN[text.data], text.offsets)
    words = words_of(text)
    breaks = np.r_[0, np.cumsum(text.data == BREAK)]
    return text, words, breaks[words.start] + words.row


class Windows(NamedTuple):
    """Distinct windows of words: a column of numbers for each place in the window, and how often each occurs.

    The numbers count ``words``, each of which has a line feed behind it; 0 is padding.
    """

    words: pa.Array
    columns: list[np.ndarray]
    times: np.ndarray


def string_hashes(strings: pa.Array) -> np.ndarray:
    text = text_of(pa.chunked_array([strings]))
    return between(running(BYTE[text.data]), text.offsets[:-1], text.offsets[1:])


def listed(text: bytes) -> pa.Array:
    """The words of a text in which each has a line feed behind it."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == BREAK) + 1
    return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(np.r_[0, ends]), pa.py_buffer(text))


def squeeze(values: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed with their bytes of equal weight side by side."""
    planes = values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)


def summed(columns: list[np.ndarray], times: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of columns of small numbers, in order, and the sum of ``times`` for each."""
    codes = columns[0]
    for column in columns[1:]:
        width = int(column.max()) + 1
        if (int(codes.max()) + 1) * width >= 1 << 63:
            _, codes = np.unique(codes, return_inverse=True)
        codes = codes * width + column
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return [column[order[first]] for column in columns], np.add.reduceat(times[order], first)


def merged(found: list[Windows]) -> Windows:
    words = pa.concat_arrays([some.words for some in found]).dictionary_encode()
    number = words.indices.to_numpy().astype(np.int64)
    starts = np.cumsum([0, *(len(some.words) for some in found)])
    columns = [number[np.concatenate([column + start for column, start in zip(same, starts)])]
               for same in zip(*(some.columns for some in found))]
    return Windows(words.dictionary, *summed(columns, np.concatenate([some.times for some in found])))


def cut_rare(found: Windows, least: int) -> Windows:
    """Each window, in order of its numbers, cut back to the longest start that occurs ``least`` times or more.

    The first word always stays.
    """
    first, *others = found.columns
    new, columns = np.r_[True, first[1:] != first[:-1]], [first]
    for column in others:
        new = new | np.r_[True, column[1:] != column[:-1]]
        starts = np.flatnonzero(new)
        often = np.add.reduceat(found.times, starts) >= least
        columns.append(np.where(np.repeat(often, np.diff(np.r_[starts, len(new)])), column, 0))
    return Windows(found.words, *summed(columns, found.times))


def windows_of(rows: pa.Table, longest: int) -> tuple[np.ndarray, Windows]:
    """The distinct windows of some texts, and the number of the language of each; words are in order."""
    text, words, piece = words_in_pieces(rows)
    n = len(words.start)
    inside = np.zeros(len(text.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    letters = text.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    offsets = np.r_[0, np.cumsum(words.end - words.start)]
    written = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    order = pc.sort_indices(written.dictionary).to_numpy()
    distinct = pa.concat_arrays([pa.array([""], pa.large_string()), written.dictionary.take(pa.array(order))])
    distinct = pc.binary_join_element_wise(distinct, *pa.array(["", chr(BREAK)], pa.large_string()))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    number = place[written.indices.to_numpy()]
    columns = [rows.column("lang").to_numpy()[words.row], number]
    for i in range(1, longest):
        column = np.zeros(n, np.int64)
        column[:-i] = np.where(piece[i:] == piece[:-i], number[i:], 0)
        columns.append(column)
    (spoken, *columns), times = summed(columns, np.ones(n, np.int64)) if n else (columns, np.zeros(0, np.int64))
    return spoken, Windows(distinct, columns, times)


def parts_of(rows: pa.Table, longest: int, buckets: int) -> Iterator[dict]:
    """The distinct windows of some texts as compressed lists, one for each language and bucket.

    The first word names a bucket and the second shifts it a little: so a common word
    fills several buckets, and a word is never in more than ``SPREAD`` of them.
    """
    language = rows.column("lang").combine_chunks().dictionary_encode()
    rows = pa.table({"lang": language.indices.cast(pa.int64()), "text": rows.column("text")})
    spoken, found = windows_of(rows, longest)
    hashes, many = string_hashes(found.words), np.uint64(buckets)
    bucket = mix(string_hashes(language.dictionary)[spoken] ^ hashes[found.columns[0]]) % many
    bucket = (bucket + hashes[found.columns[1]] % np.uint64(SPREAD)) % many
    place = spoken * buckets + bucket.astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, times, columns = place[order], found.times[order], [column[order] for column in found.columns]
    cuts = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True]).tolist() if len(place) else []
    for low, high in zip(cuts[:-1], cuts[1:]):
        used, numbers = np.unique(np.concatenate([[0], *(column[low:high] for column in columns)]), return_inverse=True)
        words = text_of(pa.chunked_array([found.words.take(pa.array(used))])).data
        name, bucket = divmod(int(place[low]), buckets)
        yield {"lang": language.dictionary[name].as_py(), "bucket": bucket, "windows": high - low, "size": len(words),
               "words": pa.compress(words.tobytes(), "zstd", asbytes=True),
               "numbers": squeeze(numbers[1:]), "times": squeeze(times[low:high])}


def read_part(part: dict, longest: int) -> Windows:
    numbers = unsqueeze(part["numbers"], longest * part["windows"])
    return Windows(listed(pa.decompress(part["words"], part["size"], "zstd", asbytes=True)),
                   np.split(numbers, longest), unsqueeze(part["times"], part["windows"]))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``BLOCK_BYTES`` of text."""
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES, batch.num_rows):
            more = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if waiting and size + more > BLOCK_BYTES:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size += more
    if waiting:
        yield pa.Table.from_batches(waiting)


def count_windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, w1, w2, ..., n): how often a window of words starts with ``w1``; short ones are padded with ''.

    Every word starts one window, which ends with its piece or after ``longest`` words.
    Most windows are rare, and a row for each would take many times the room of the
    text. So texts are counted in blocks, which send their distinct windows as
    compressed lists. Windows that start with the same two words meet in one bucket.
    There they are summed and cut back to the longest start that the language has
    ``least`` times or more, as nobody asks for what is rare. The first word always
    stays, since other buckets may hold more of it. A bucket reads its lists bit by bit
    and keeps only distinct windows in memory.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    buckets = bucket_count(docs, WINDOWS_PER_BYTE)
    names = [f"w{i + 1}" for i in range(longest)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            parts = list(parts_of(rows, longest, buckets))
            if parts:
                yield pa.RecordBatch.from_pylist(parts, PARTS)

    def add_up(key: tuple[pa.Scalar, ...], sent: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in sent:
            for parts in slices(batch, "numbers", TOGETHER_BYTES, batch.num_rows):
                found = [merged([*found, *(read_part(part, longest) for part in parts.to_pylist())])]
        words, columns, times = cut_rare(found[0], least)
        words = pc.utf8_rtrim(words, chr(BREAK))
        columns = [words.take(pa.array(column)).cast(pa.string()) for column in columns]
        yield pa.RecordBatch.from_arrays([pa.repeat(key[0], len(times)), *columns, pa.array(times)], ["lang", *names, "n"])

    schema = ", ".join(["lang string", *(f"{name} string" for name in names), "n long"])
    parts = docs.mapInArrow(send, "lang string, bucket int, windows int, size int, "
                                  "words binary, numbers binary, times binary")
    return parts.groupBy("lang", "bucket").applyInArrow(add_up, schema)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, f): occurrences of each phrase of up to ``longest`` words with ``least`` or more.

    ``words`` is the phrase's number of words; 0 stands for all words of the language.
    Only windows of the full length are counted. A phrase occurs as often as the windows
    that start with it, so one ROLLUP over the windows' columns gives all shorter ones.
    Prefixes that reach into the padding are dropped before they are sent to be summed.
    """
    found = count_windows(docs, longest, least)
    names = [c for c in found.columns if c.startswith("w")]
    rolled = found.rollup("lang", *names).agg(F.sum("n").alias("f")).where("lang IS NOT NULL")
    for name in names:
        rolled = rolled.where(F.col(name).isNull() | (F.col(name) != ""))
    rolled = rolled.where((F.col("f") >= least) | F.col(names[0]).isNull())
    return rolled.select("lang", F.concat_ws(" ", *names).alias("phrase"),
                         F.size(F.array_compact(F.array(*names))).alias("words"), "f")


def without_fragments(phrases: DataFrame, percent: int = 50) -> DataFrame:
    """``phrases`` but those that mostly occur inside one longer phrase: in ``percent`` of cases or more."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within")).where("within IS NOT NULL")
    kept = F.col("within").isNull() | (100 * F.col("within") < percent * F.col("f"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(kept).drop("within")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score): ``phrases`` of two words or more, each with its weakest cut.

    A cut parts a phrase that occurs ``a`` times into one that occurs ``l`` times and
    one that occurs ``r`` times. Its score is ``1000000 * a * a / (l * r)``, rounded
    down; of equal scores, that with the shortest first part counts.
    """
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    parts = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    cuts = cuts.join(parts, ["lang", "first"])
    cuts = cuts.select("lang", "phrase", "a", "k", "l", F.expr("substring(phrase, length(first) + 2)").alias("rest"))
    cuts = cuts.join(parts.withColumnsRenamed({"first": "rest", "l": "r"}), ["lang", "rest"]).drop("rest")
    cuts = cuts.withColumn("score", F.expr(
        "(CAST(1000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)))"
        " div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """``phrases`` with ``rank`` in their language, from 1 to ``most``.

    A language can hold most phrases, so parts of it are ranked first and only their
    best ones meet.
    """
    groups = max(1, phrases.count() // CANDIDATES_TOGETHER)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*order)
    some = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` strongest phrases.

    Texts are read in lower case (A-Z) and end a phrase at ``.,;:!?`` and line breaks.
    A phrase has two to ``longest`` words and occurs ``a`` times, ``least`` or more;
    ``l``, ``r`` and ``score`` are those of its weakest cut, and ``n`` is the number of
    words of its language. Phrases that mostly occur inside one longer phrase are left
    out. Ties go to the more frequent phrase, then to the first in the alphabet.

    A null text has no words; a null ``lang`` is the language ``und``. Repeated rows
    count each time. Other columns are ignored. Counts are exact.
    """
    if longest < 2:
        raise ValueError("a phrase has two words or more")
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, longest, least).checkpoint()
    phrases = score_phrases(without_fragments(counts.where("words > 1")), counts).checkpoint()
    size = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return best_phrases(phrases, most).join(size, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(read_documents(spark, tables_dir))
