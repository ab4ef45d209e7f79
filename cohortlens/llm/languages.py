"""Language of a text by the nearest of several centroids per language."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .documents import add_columns, read_documents
from .hashing import Text, text_of

SIZE_BITS = 12
UNKNOWN = "und"


class Model(NamedTuple):
    """Languages, and for each centroid its language's place, direction and least similarity of a member."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    language: np.ndarray
    least: np.ndarray


def _letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    for c in range(ord("a"), ord("z") + 1):
        table[c] = table[c - 32] = c
    return table


LETTERS = _letters()


def gram_counts(text: Text) -> np.ndarray:
    """How often each text has each three-byte gram, by a hash of the gram; all but letters count as one space."""
    n, size = len(text.offsets) - 1, 1 << SIZE_BITS
    data = LETTERS[text.data]
    if len(data) < 3:
        return np.zeros((n, size), np.float32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    row = text.row
    inside = (row[:-2] == row[2:]) & ((data[:-2] != 32) | (data[1:-1] != 32))
    place = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIZE_BITS)
    return np.bincount(row[:-2][inside] * size + place[inside], minlength=n * size).reshape(n, size).astype(np.float32)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; texts without grams stay zero."""
    found = np.log1p(counts) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def clustered(points: np.ndarray, most: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` directions that the points gather around, from starts far apart; and each point's own."""
    centres = [points.mean(axis=0)]
    while len(centres) < min(most, len(points)):
        near = np.max(points @ np.array(centres).T, axis=1)
        centres.append(points[np.argsort(near, kind="stable")[len(points) // 20]])
    centres = np.array(centres)
    for _ in range(steps):
        own = np.argmax(points @ centres.T, axis=1)
        centres = np.array([points[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, np.argmax(points @ centres.T, axis=1)


def learn_languages(labelled: DataFrame, sample: int = 4000, centroids: int = 4) -> Model:
    """Learn from the columns ``text`` and ``lang``, in rows where neither is null.

    About ``sample`` texts are used at most, the same number for each language, picked
    by a hash of ``doc_id``; their gram counts are what reaches the driver.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        none = np.zeros((0, 1 << SIZE_BITS), np.float32)
        return Model([], np.ones(1 << SIZE_BITS, np.float32), none, np.zeros(0, np.int64), np.zeros(0))
    each = max(1, sample // len(sizes))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, each / n))))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).drop("doc_id")

    def count(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counts = gram_counts(text_of(pa.chunked_array([batch.column("text")])))
        return {"text": pa.array([c.astype(np.uint32).tobytes() for c in counts], pa.binary())}

    rows = add_columns(picked, "text binary", count).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    counts = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint32).reshape(-1, 1 << SIZE_BITS)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    points, names = vectors(counts.astype(np.float32), weights), np.array(rows.column("lang").to_pylist())
    languages, found, owner, least = sorted(set(names.tolist())), [], [], []
    for i, name in enumerate(languages):
        own = points[names == name]
        centres, nearest = clustered(own, centroids)
        similar = np.einsum("ij,ij->i", own, centres[nearest])
        found.append(centres)
        owner += [i] * len(centres)
        least += [similar[nearest == k].min(initial=1.0) for k in range(len(centres))]
    return Model(languages, weights, np.concatenate(found).astype(np.float32), np.array(owner), np.array(least))


def identify_languages(docs: DataFrame, model: Model, slack: float = 0.5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from ``text`` alone.

    A text is a vector of its letter grams, weighted by TF-IDF and of length one. The
    nearest centroid by cosine names the language; ``score`` is that cosine. A text is
    ``rejected`` if it lies further out than any that the centroid was learned from:
    its cosine is below ``slack`` times their smallest. The nearest language is given
    all the same. A null text or one without a letter is ``und``, with score 0, and
    rejected; so is every text if nothing could be learned. Columns of ``docs`` named
    like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m, n = shared.value, batch.num_rows
        if not m.languages:
            return {"lang_pred": pa.array([UNKNOWN] * n), "score": pa.array(np.zeros(n)), "rejected": pa.array([True] * n)}
        found = vectors(gram_counts(text_of(pa.chunked_array([batch.column("text")]))), m.weights) @ m.centroids.T
        best = np.argmax(found, axis=1)
        score = np.clip(found[np.arange(n), best].astype(np.float64), 0, 1)
        return {"lang_pred": pa.array([m.languages[i] for i in m.language[best]]), "score": pa.array(score),
                "rejected": pa.array(score < slack * m.least[best])}

    named = add_columns(docs, "lang_pred string, score double, rejected boolean", name, most_rows=256)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return named.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(lettered, F.col("score")).otherwise(0.0),
                              "rejected": ~lettered | F.col("rejected")})


def held_out() -> Column:
    """A quarter of all documents, by a checksum of the id; nothing is learned from it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those that are not held out."""
    docs = read_documents(spark, tables_dir)
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
