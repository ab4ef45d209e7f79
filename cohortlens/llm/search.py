"""Ranked lexical search: the best documents for each of many queries."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortlens.session import ensure_checkpoint_dir

from .documents import LARGEST, document_ids, read_documents, read_table, slices
from .hashing import Text, text_of, within, word_hashes, words_of

QUERY_BYTES = 1 << 20
SEGMENT_DOCUMENTS, SEGMENT_POSTINGS = 1 << 14, 1 << 21
# letters, digits and all characters beyond ASCII make terms, A-Z in lower case; the rest parts them
LETTERS = np.full(256, 0x20, np.uint8)
for span in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    LETTERS[span] = span
LETTERS[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
SEGMENT = ("docs array<long>, sizes array<long>, terms array<int>, places array<int>, times array<int>, "
           "held array<int>, held_by array<long>")


class Queries(NamedTuple):
    """A block of queries: their ids, and the numbers of each one's terms, the rarest first."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    n_docs: int
    n_terms: int


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term of a column's texts, and the text it is in."""
    text = text_of(pa.chunked_array([column]))
    text = Text(LETTERS[text.data], text.offsets)
    words = words_of(text)
    return word_hashes(text, words), words.row


def query_terms(queries: DataFrame, item: str) -> DataFrame:
    """(item, terms): the distinct terms of each query as hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row = terms_of(batch.column("text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            own = [np.unique(keys[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(item), pa.array(own, pa.list_(pa.int64()))], [item, "terms"])

    schema = StructType([StructField(item, queries.schema[item].dataType), *StructType.fromDDL("terms array<long>")])
    return queries.select(item, "text").mapInArrow(read, schema)


def index_segments(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """Inverted lists of the terms ``keys`` (sorted hashes) for segments of some thousand documents each.

    ``docs`` and ``sizes`` are a segment's documents and their numbers of terms. In the
    order of ``terms``, each posting has the document's place in the segment and how
    often it holds the term. ``held_by`` counts the documents with each term of ``held``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first = np.cumsum([0, *(len(ids) for ids, *_ in parts)])
        ids, sizes, terms, places, times = (np.concatenate(c) for c in zip(*parts))
        places = places + np.repeat(first[:-1], [len(p[2]) for p in parts])
        order = np.argsort(terms, kind="stable")
        held, held_by = np.unique(terms, return_counts=True)
        columns = (ids, sizes, terms[order], places[order], times[order], held, held_by)
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([c.astype(k.to_pandas_dtype())], pa.list_(k)) for c, k in zip(columns, kinds)],
            names=["docs", "sizes", "terms", "places", "times", "held", "held_by"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, parts = shared.value, []
        for batch in batches:
            for part in slices(batch, "text", 1 << 20, SEGMENT_DOCUMENTS):
                found, row = terms_of(part.column("text"))
                at = within(found, wanted)
                pairs, times = np.unique(row[at] * len(wanted) + np.searchsorted(wanted, found[at]), return_counts=True)
                places, terms = np.divmod(pairs, max(1, len(wanted)))
                ids = document_ids(pa.Table.from_batches([part]))
                parts.append((ids, np.bincount(row, minlength=part.num_rows), terms, places, times))
                if (sum(len(p[0]) for p in parts) >= SEGMENT_DOCUMENTS
                        or sum(len(p[2]) for p in parts) >= SEGMENT_POSTINGS):
                    yield segment(parts)
                    parts = []
        if parts:
            yield segment(parts)

    return docs.select("doc_id", "text").mapInArrow(index, SEGMENT)


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, most: int, known: int) -> np.ndarray:
    """Scores of a segment's documents for one query, exact for each that can be among the best ``most``.

    ``lists`` has the documents of each term and what it adds to their scores, the
    rarest term first. A document gets an accumulator when a term first finds it. Once
    all remaining terms together cannot lift a new document to the score at place
    ``most`` (or to ``known``, which as many documents reach elsewhere), no more are
    made, and the remaining terms only add to those that exist.
    """
    rest = np.cumsum([0, *(int(add.max()) for _, add in reversed(lists))])[::-1]
    scores, new = np.zeros(n_docs, np.int64), True
    for (places, add), bound in zip(lists, rest):
        if new and bound <= max(known, int(scores.max(initial=0))):
            least = int(np.partition(scores, -most)[-most]) if n_docs >= most else 0
            new = max(known, least) <= bound
        if not new:
            known_places = scores[places] > 0
            places, add = places[known_places], add[known_places]
        scores[places] += add
    return scores


def best(docs: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores above 0 with their documents; of equal scores, the smallest ids."""
    least = max(1, int(np.partition(scores, -most)[-most])) if len(scores) > most else 1
    some = np.flatnonzero(scores >= least)
    some = some[np.lexsort((docs[some], -scores[some]))[:most]]
    return docs[some], scores[some]


def search_segments(segments: DataFrame, queries: Queries, id_field: StructField, most: int) -> DataFrame:
    """(query, item id, doc_id, score): for each query, the best documents of each partition of ``segments``."""
    shared = segments.sparkSession.sparkContext.broadcast(queries)
    schema = StructType([*StructType.fromDDL("query long"), id_field, *StructType.fromDDL("doc_id long, score long")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        nothing = np.zeros(0, np.int64)
        found = [(nothing, nothing)] * len(asked.terms)
        for batch in batches:
            for i in range(batch.num_rows):
                docs, sizes, terms, places, times = (batch.column(c)[i].values.to_numpy() for c in range(5))
                times = times.astype(np.int64)
                norm = 10 + 90 * sizes * asked.n_docs // max(1, asked.n_terms)
                add = asked.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[places]))
                cuts = np.searchsorted(terms, np.arange(len(asked.weights) + 1))
                for query, own in enumerate(asked.terms):
                    lists = [(places[cuts[t]:cuts[t + 1]], add[cuts[t]:cuts[t + 1]]) for t in own if cuts[t] < cuts[t + 1]]
                    if lists:
                        before, reached = found[query]
                        known = int(reached[-1]) if len(reached) == most else 0
                        ids, scores = best(docs, accumulate(lists, len(docs), most, known), most)
                        found[query] = best(np.r_[before, ids], np.r_[reached, scores], most)
        query = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), asked.ids.take(pa.array(query)), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                names=schema.names)

    return segments.mapInArrow(search, schema)


def search_documents(docs: DataFrame, queries: DataFrame, item: str = "item_id", most: int = 10) -> DataFrame:
    """(item, rank, doc_id, score): the ``most`` best documents for each of ``queries``.

    A document's score sums, over the query's distinct terms that it holds, the term's
    weight (higher for terms in few documents) times a share that grows with its
    occurrences and falls with the document's length. All of it is whole numbers but for
    the logarithm in the weight. Documents with a score of 0 are left out; equal scores
    are ranked by ``doc_id``.

    Queries are handled in blocks of about a megabyte of text, whose terms each task
    knows. For each block, documents are read once into segments with inverted lists of
    these terms. Each segment is then searched term by term (see ``accumulate``).

    Null and empty texts have no terms. A null ``doc_id`` counts as the largest and
    comes back as null. Repeated documents are ranked each on their own; queries alike
    in id and text are one. Queries that share an id only are ranked apart. Terms are
    equal if their 64-bit hashes are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    id_field = queries.schema[item]
    queries = queries.select(item, "text").distinct()
    blocks = max(1, math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    found = []
    for block in range(blocks):
        asked = query_terms(queries.where(F.pmod(F.xxhash64(item, "text"), F.lit(blocks)) == block), item).toArrow()
        own = [np.array(terms, np.int64).view(np.uint64) for terms in asked.column("terms").to_pylist()]
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        segments = index_segments(docs, keys).checkpoint()
        sizes = segments.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        n_docs, n_terms = sizes[0], sizes[1] or 0
        held = segments.select(F.explode(F.arrays_zip("held", "held_by")).alias("t")).groupBy("t.held").agg(
            F.sum("t.held_by").alias("held_by")).toArrow()
        held_by = np.zeros(len(keys), np.int64)
        held_by[held.column("held").to_numpy()] = held.column("held_by").to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held_by.tolist()], np.int64)
        terms = [np.searchsorted(keys, t) for t in own]
        terms = [t[np.argsort(held_by[t], kind="stable")] for t in terms]
        ids = asked.column(item).combine_chunks()
        found.append(search_segments(segments, Queries(ids, terms, weights, n_docs, n_terms), id_field, most)
                     .withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(item, "rank", F.nullif("doc_id", F.lit(LARGEST)).alias("doc_id"), "score")


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
