"""Near-duplicate documents: signatures in inverted lists, and groups of linked documents."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import components
from cohortlens.session import ensure_checkpoint_dir

from .blocks import pack, unpack
from .documents import LARGEST, read_documents
from .hashing import between, lower_ascii, mix, powers, running, text_of, windows, word_hashes, words_of

COORDINATES = 64
LONGEST_LIST = 4096
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
FOUND = "doc_id long, block long, n_shingles long, same long, sketch binary, postings array<long>"


def shingles_of(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, in order of text, and where each text's start (and the last end)."""
    n, text = rows.num_rows, lower_ascii(text_of(rows.column("text")))
    words = words_of(text)
    hashes = word_hashes(text, words)
    start, keys = windows(hashes, words.row, size)
    row = words.row[start]
    count = np.bincount(words.row, minlength=n)
    short = np.flatnonzero((count > 0) & (count < size))
    first = np.searchsorted(words.row, short)
    keys = np.r_[keys, between(running(hashes), first, first + count[short])]
    row = np.r_[row, short]
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])][:len(keys)]
    return keys[new], np.searchsorted(row[new], np.arange(n + 1))


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of each set under each of the orders of all shingles; sets must not be empty."""
    return np.stack([np.minimum.reduceat(keys * factor, bounds[:-1]) for factor in FACTORS], axis=1)


def listed_and_enough(percent: int) -> tuple[int, int]:
    """How many coordinates to list documents under, and how many must agree in a pair.

    Each agrees with a chance of ``percent`` % or more if two documents are linked. Lists
    miss fewer than one link in a million, the count fewer than five.
    """
    share, missed, enough = percent / 100, 0.0, 0
    listed = next((k for k in range(1, COORDINATES) if (1 - share) ** k < 1e-6), COORDINATES)
    while enough < COORDINATES:
        missed += comb(COORDINATES, enough) * share ** enough * (1 - share) ** (COORDINATES - enough)
        if missed >= 5e-6:
            break
        enough += 1
    return listed, enough


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where rows begin and end that agree in all of the sorted columns."""
    new = np.zeros(len(columns[0]) + 1, bool)
    new[[0, -1]] = True
    for c in columns:
        new[1:-1] |= c[1:] != c[:-1]
    cuts = np.flatnonzero(new).tolist()
    return zip(cuts[:-1], cuts[1:])


def colliding(sketches: np.ndarray, postings: np.ndarray, coordinate: int, enough: int) -> np.ndarray:
    """Which documents of a list have another there that agrees in ``enough`` coordinates.

    A pair counts in the first list that both are in, and is skipped in later ones.
    """
    n, found = len(sketches), np.zeros(len(sketches), bool)
    step = max(1, (1 << 18) // n)
    for low in range(0, n, step):
        part = slice(low, low + step)
        same = np.zeros((len(sketches[part]), n), np.uint8)
        for k in range(COORDINATES):
            same += sketches[part, None, k] == sketches[None, :, k]
        match = same >= enough
        for k in range(coordinate):
            match &= postings[part, None, k] != postings[None, :, k]
        match[np.arange(len(match)), np.arange(low, low + len(match))] = False
        found[part] |= match.any(axis=1)
    return found


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links lead to; a link is an overlap of ``percent`` of the union or more.

    Some sets at a time are compared with all behind them, so that only links are held
    for every pair, not sizes of overlaps.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.r_[True, every[1:] != every[:-1]]
    column = np.cumsum(new) - 1
    common = np.bincount(column) > 1
    place = np.cumsum(common) - 1
    use = common[column]
    column, owner = place[column[use]], owner[use]
    columns = int(place[-1]) + 1
    link, step, width = np.zeros((n, n), bool), max(1, (1 << 20) // n), max(1, min(columns, (1 << 22) // n))
    cuts = np.searchsorted(column, np.arange(0, columns + width, width))
    for low in range(0, n, step):
        shared = np.zeros((min(step, n - low), n - low), np.float32)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            behind = owner[a:b] >= low
            if behind.any():
                held = np.zeros((n - low, width), np.float32)
                held[owner[a:b][behind] - low, column[a:b][behind] - i * width] = 1
                shared += held[:step] @ held.T
        link[low:low + step, low:] = 100 * shared >= percent * (sizes[low:low + step, None] + sizes[low:] - shared)
        link[low:, low:low + step] |= link[low:low + step, low:].T
    root = np.full(n, -1)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start], wave = start, [start]
        while wave:
            found = np.flatnonzero(link[wave.pop()] & (root < 0))
            root[found] = start
            wave += found.tolist()
    return root


def near_copies(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Words are compared in lower case (A-Z only). A document's set holds its distinct
    runs of ``shingle`` words, or all its words as one run if it has fewer. Documents
    are linked if their sets' intersection is ``percent`` % of the union or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks
    the document that has it. A null text, or one without words, is linked with nothing.
    A null ``doc_id`` counts as the largest; rows that share one are one document.

    The method is an inverted join on signatures. Documents with equal sets are taken
    together first. A signature has 64 coordinates, each the least shingle in an order
    of its own. Every document is listed under the values of its first coordinates (8 at
    85 %): a prefix that two linked documents miss with a chance below one in a million.
    Lists of one are dropped. In the others collisions over all coordinates are counted,
    and pairs with too few (below 40 of 64 at 85 %) are skipped, which again loses fewer
    than one link in 100,000.
    What remains is compared on the full sets. A long list is dealt out to cells of
    bounded size that cover each pair; a cell tells each document only the first one
    that its links lead to, never all pairs.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LARGEST)).alias("doc_id"), "text")
    packed = pack(docs)
    prefix, enough = listed_and_enough(percent)

    def sign(key: tuple, block: pa.Table) -> pa.Table:
        rows = unpack(block)
        keys, bounds = shingles_of(rows, shingle)
        size = np.diff(bounds)
        some = np.flatnonzero(size)
        n = len(some)
        same, sketch = np.zeros(n, np.uint64), np.zeros((n, COORDINATES), np.uint64)
        if n:
            starts = np.r_[bounds[:-1][some], len(keys)]
            sketch = signatures(keys, starts)
            same = mix(np.add.reduceat(mix(keys), starts[:-1]) + size[some].astype(np.uint64))
        listed = mix(sketch[:, :prefix] + powers(prefix + 1)[1:prefix + 1])
        short = (mix(sketch) >> np.uint64(48)).astype(np.uint16)
        full = np.full(rows.num_rows, -1)
        full[some] = np.arange(n)
        has = [i if i >= 0 else None for i in full.tolist()]
        return pa.table({
            "doc_id": rows.column("doc_id"), "block": pa.array([key[0].as_py()] * len(full), pa.int64()),
            "n_shingles": pa.array(size),
            "same": pa.array(same.view(np.int64)).take(pa.array(has, pa.int64())),
            "sketch": pa.array([None if i is None else short[i].tobytes() for i in has], pa.binary()),
            "postings": pa.array([None if i is None else listed[i].view(np.int64) for i in has], pa.list_(pa.int64())),
        })

    signed = packed.groupBy("block").applyInArrow(lambda key, block: sign(key, block), FOUND).checkpoint()
    sets = signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min(F.struct("doc_id", "block", "sketch", "postings")).alias("first")).select("same", "first.*").checkpoint()

    listed = sets.select("doc_id", F.posexplode("postings").alias("coordinate", "value"))
    lengths = listed.groupBy("coordinate", "value").count().where("count > 1")
    parts = F.ceil(F.col("count") / LONGEST_LIST).cast("int")
    own = F.pmod(F.hash("doc_id"), F.col("parts"))
    cells = (listed.join(lengths, ["coordinate", "value"]).withColumn("parts", parts)
             .select("doc_id", "coordinate", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
                     .alias("other"))
             .select("doc_id", "coordinate", F.xxhash64("coordinate", "value", F.least("own", "other"),
                                                        F.greatest("own", "other")).alias("cell"))).checkpoint()
    bundles = max(1, cells.count() // 8192)
    bundle = F.pmod(F.col("cell"), F.lit(bundles)).alias("bundle")

    def count_collisions(_: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        cell, coordinate = rows.column("cell").to_numpy(), rows.column("coordinate").to_numpy()
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint16).reshape(-1, COORDINATES)
        postings = np.array(rows.column("postings").to_pylist(), np.int64)
        found = np.zeros(len(cell), bool)
        for a, b in runs(cell):
            if b - a > 1:
                found[a:b] = colliding(sketch[a:b], postings[a:b], int(coordinate[a]), enough)
        return rows.select(["block", "doc_id", "cell"]).filter(pa.array(found))

    matches = (cells.join(sets.select("doc_id", "block", "sketch", "postings"), "doc_id").select("*", bundle)
               .groupBy("bundle").applyInArrow(lambda key, rows: count_collisions(key, rows),
                                               "block long, doc_id long, cell long"))

    def full_sets(_: tuple, block: pa.Table, wanted: pa.Table) -> pa.Table:
        if not wanted.num_rows or not block.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "cell": pa.array([], pa.int64()),
                             "shingles": pa.array([], pa.binary())})
        rows = unpack(block)
        place = {doc: i for i, doc in enumerate(rows.column("doc_id").to_pylist())}
        at = np.array([place[doc] for doc in wanted.column("doc_id").to_pylist()])
        need = np.unique(at)
        keys, bounds = shingles_of(rows.take(pa.array(need)), shingle)
        sent = [keys[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.table({"doc_id": wanted.column("doc_id"), "cell": wanted.column("cell"),
                         "shingles": pa.array([sent[i] for i in np.searchsorted(need, at).tolist()], pa.binary())})

    def compare(_: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
        cell, ids = rows.column("cell").to_numpy(), rows.column("doc_id").to_numpy()
        data, root = rows.column("shingles").to_pylist(), np.arange(len(ids))
        for a, b in runs(cell):
            if b - a > 1:
                root[a:b] = a + linked([np.frombuffer(x, np.uint64) for x in data[a:b]], percent)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    links = (packed.groupBy("block").cogroup(matches.groupBy("block"))
             .applyInArrow(lambda key, block, wanted: full_sets(key, block, wanted),
                           "doc_id long, cell long, shingles binary").select("*", bundle)
             .groupBy("bundle").applyInArrow(lambda key, rows: compare(key, rows), "a long, b long"))
    groups = components(links)
    named = sets.select("same", "doc_id").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_documents(spark, tables_dir))
