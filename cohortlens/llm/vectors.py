"""Near-duplicate vectors: small-world graphs per shard, searched from everywhere."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import components
from cohortlens.session import ensure_checkpoint_dir

from .documents import read_table

NEIGHBOURS = 16
LAYER_SHARE = 16
BEAM = 32
DESCENT = 4
AUDITED = 64
LEAST_RECALL = 0.99
TOGETHER = 256
GROUP_NUMBERS = 1 << 25
PART_BYTES = 8 << 20


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    Every layer holds one in 16 of the nodes below it. A node is linked to near ones
    that were there before it, and they to it; each node also keeps links to a few
    that are not near each other, so that a tight group stays reachable.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray] | None = None):
        """Build the graph, or take the links of each layer from one built before."""
        self.points = points.astype(np.float32)
        self.layers: list[tuple[int, np.ndarray]] = [(len(links), links) for links in layers or []]
        if layers:
            return
        sizes = [len(points)]
        while sizes[-1] > 4 * LAYER_SHARE:
            sizes.append(sizes[-1] // LAYER_SHARE)
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        """Link the first ``size`` nodes; batches grow with the layer, and each also looks at itself."""
        links = np.full((size, 2 * NEIGHBOURS), -1, np.int32)
        first = min(size, TOGETHER)
        self._link(links, np.arange(first), np.arange(first)[None, :].repeat(first, 0),
                   self.points[:first] @ self.points[:first].T)
        self.layers.append((size, links))
        done = first
        while done < size:
            batch = np.arange(done, min(size, done + TOGETHER))
            near, similar = self.search(self.points[batch], BEAM)
            own = self.points[batch] @ self.points[batch].T
            self._link(links, batch, np.c_[near, batch[None, :].repeat(len(batch), 0)], np.c_[similar, own])
            done = batch[-1] + 1

    def _link(self, links: np.ndarray, nodes: np.ndarray, near: np.ndarray, similar: np.ndarray) -> None:
        similar = np.where((near == nodes[:, None]) | (near < 0), -2, similar)
        order = np.argsort(-similar, axis=1, kind="stable")
        close = np.take_along_axis(near, order, 1)
        # half of the links to the nearest, half spread over the rest of what was found
        width = min(close.shape[1], BEAM)
        spread = np.linspace(NEIGHBOURS // 2, width - 1, NEIGHBOURS // 2).astype(int) if width > NEIGHBOURS else \
            np.arange(min(NEIGHBOURS // 2, width), width)
        chosen = np.unique(np.r_[np.arange(min(NEIGHBOURS // 2, width)), spread])
        found = np.where(np.take_along_axis(similar, order, 1)[:, chosen] > -2, close[:, chosen], -1)
        links[nodes, :found.shape[1]] = found
        back = np.stack([found.ravel(), np.repeat(nodes, found.shape[1])], axis=1)
        for to, node in back[back[:, 0] >= 0].tolist():
            room = links[to, NEIGHBOURS:]
            if node not in links[to]:
                room[(node * 40503 >> 4) % NEIGHBOURS if room[-1] >= 0 else int(np.argmax(room < 0))] = node

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, -1 where there are fewer, and their similarity."""
        n = len(queries)
        ids = np.zeros((n, 1), np.int64)
        similar = queries @ self.points[:1].T
        for depth, (size, links) in enumerate(self.layers):
            if not (links >= 0).any():
                continue
            # upper layers only lead to a place to start from
            width = beam if depth == len(self.layers) - 1 else min(beam, DESCENT)
            ids, similar = self._walk(queries, ids, similar, links, size, width)
        return ids, similar

    def _walk(self, queries, ids, similar, links, size, width):
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, size + 1), bool)
        seen[rows, ids] = True
        seen[:, size] = True
        pad = width - ids.shape[1]
        if pad > 0:
            ids = np.c_[ids, np.full((n, pad), size)]
            similar = np.c_[similar, np.full((n, pad), -2, np.float32)]
        ids = np.where(ids < 0, size, ids)
        opened = ids == size
        active = np.arange(n)
        while len(active):
            rank = np.where(opened[active], -3, similar[active])
            at = np.argpartition(-rank, min(3, width - 1), axis=1)[:, :4]
            fresh = np.take_along_axis(rank, at, 1) > -3
            more = fresh.any(axis=1)
            active, at, fresh = active[more], at[more], fresh[more]
            if not len(active):
                break
            here = active[:, None]
            nodes = np.where(fresh, ids[here, at], size)
            opened[here, at] = True
            next_ids = np.where((nodes < size)[:, :, None], links[np.minimum(nodes, size - 1)], -1).reshape(len(active), -1)
            next_ids = np.where(next_ids < 0, size, next_ids)
            next_ids.sort(axis=1)
            next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = size
            next_ids = np.where(seen[here, next_ids], size, next_ids)
            seen[here, next_ids] = True
            value = np.einsum("qkd,qd->qk", self.points[np.minimum(next_ids, size - 1)], queries[active])
            value = np.where(next_ids < size, value, -2)
            every, worth = np.c_[ids[active], next_ids], np.c_[similar[active], value]
            state = np.c_[opened[active], next_ids == size]
            best = np.argpartition(-worth, width - 1, axis=1)[:, :width]
            ids[active], similar[active] = np.take_along_axis(every, best, 1), np.take_along_axis(worth, best, 1)
            opened[active] = np.take_along_axis(state, best, 1)
        return np.where(ids == size, -1, ids), similar


def probes(exact: np.ndarray, least: float) -> np.ndarray:
    """Made-up vectors, each just near enough to one of ``exact`` to match it."""
    near = exact[::max(1, len(exact) // AUDITED)]
    aside = np.random.default_rng(1).normal(size=near.shape)
    aside -= np.einsum("ij,ij->i", aside, near)[:, None] * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = least + 0.01 * (1 - least)
    return cosine * near + np.sqrt(1 - cosine * cosine) * aside


def matches(graph: Graph, exact: np.ndarray, queries: np.ndarray, own: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of ``least`` or more.

    ``own`` is the node that a query itself is, or -1; the two are no pair. The beam of
    a query is doubled while all of it matches. All beams are doubled until an audit
    finds nearly all matches. It compares some queries with every node, and as many
    made-up ones that have a match, so that it also tells where matches are rare.
    """
    some = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
    made = probes(exact, least)
    audited, audited_own = np.r_[queries[some], made], np.r_[own[some], np.full(len(made), -1)]
    truth = audited @ exact.T >= least
    truth[np.flatnonzero(audited_own >= 0), audited_own[audited_own >= 0]] = False

    def look(queries: np.ndarray, own: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        coarse, asked, found = queries.astype(np.float32), [], []
        for low in range(0, len(queries), TOGETHER):
            part, width = np.arange(low, min(len(queries), low + TOGETHER)), beam
            while len(part):
                ids, similar = graph.search(coarse[part], min(width, len(exact)))
                full = (similar.min(axis=1) >= least - 1e-4) & (width < len(exact))
                i, j = np.nonzero((similar >= least - 1e-4) & (ids >= 0) & ~full[:, None])
                node = ids[i, j]
                true = (np.einsum("ij,ij->i", queries[part[i]], exact[node]) >= least) & (node != own[part[i]])
                asked.append(part[i[true]])
                found.append(node[true])
                part, width = part[full], 2 * width
        return np.concatenate(asked), np.concatenate(found)

    beam = BEAM
    while beam < len(exact) and len(look(audited, audited_own, beam)[0]) < LEAST_RECALL * truth.sum():
        beam *= 2
    return look(queries, own, beam)


def near_vectors(vectors: DataFrame, least: float = 0.95, shard_rows: int = 100_000, shards: int = 6) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding).

    Vectors are linked if their cosine is ``least`` or more in double precision, whatever
    their length. ``n_links`` counts the others that a vector is linked with directly,
    ``component_id`` is the smallest ``vec_id`` that links lead to, ``kept`` marks its
    row. A vector that is null, empty, zero, or holds a null, NaN or infinity is linked
    with nothing; nor are vectors of different size. A null ``vec_id`` stays null and is
    linked with nothing. Rows that share a ``vec_id`` count each on their own.

    Equal vectors are taken together first. The distinct ones of a size are dealt out to
    shards, at least ``shards`` and of about ``shard_rows`` rows at most, fewer if vectors
    are long. Each shard's hierarchical small-world graph is built once and stored. Every
    vector queries every shard, in blocks that are bounded like shards, so a task holds
    one graph and one block however large the table is. Of the links found, a block
    passes on counts and one link from each vector to the smallest one of its group.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    size = F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x * x)
    fit = F.coalesce((size > 0) & (size < float("inf")) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(fit, numbers).alias("embedding"))
    distinct = rows.dropna().groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")) \
        .withColumn("width", F.size("embedding")).checkpoint()
    most = F.least(F.lit(shard_rows), F.greatest(F.lit(1), F.floor(F.lit(GROUP_NUMBERS) / F.col("width"))))
    sizes = distinct.groupBy("width").count().select("width", F.ceil(F.col("count") / most).alias("blocks")) \
        .withColumn("shards", F.greatest(F.lit(shards).cast("long"), "blocks"))
    dealt = distinct.join(F.broadcast(sizes), "width")

    def unit(table: pa.Table) -> np.ndarray:
        points = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        points = points / np.abs(points).max(axis=1, keepdims=True)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    def build(key: tuple, nodes: pa.Table) -> pa.Table:
        """The shard's graph with its vectors, as bytes in parts."""
        nodes = nodes.sort_by("id")
        nodes = nodes.take(pa.array(np.random.default_rng(0).permutation(nodes.num_rows)))
        points, sink = unit(nodes), io.BytesIO()
        np.savez(sink, nodes.column("id").to_numpy(), nodes.column("copies").to_numpy(), points,
                 *(links for _, links in Graph(points).layers))
        data = sink.getvalue()
        parts = [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        same = [pa.array([k.as_py()] * len(parts), t) for k, t in zip(key, (pa.int32(), pa.int64(), pa.int64()))]
        return pa.table([*same, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                        names=["width", "shard", "blocks", "part", "data"])

    def ask(graph: pa.Table, queries: pa.Table) -> pa.Table:
        """Look up a block of queries in a shard, and group all vectors that these links join."""
        if not graph.num_rows or not queries.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "n_links", "other")})
        stored = np.load(io.BytesIO(b"".join(graph.sort_by("part").column("data").to_pylist())))
        ids, copies, points, *layers = (stored[name] for name in stored.files)
        query_ids = queries.column("id").to_numpy()
        order = np.argsort(ids)
        at = order[np.minimum(np.searchsorted(ids[order], query_ids), len(ids) - 1)]
        query, node = matches(Graph(points, layers), points, unit(queries), np.where(ids[at] == query_ids, at, -1), least)
        every, place = np.unique(np.r_[query_ids[query], ids[node]], return_inverse=True)
        a, b = place[:len(query)], place[len(query):]
        n_links = np.zeros(len(every), np.int64)
        np.add.at(n_links, a, copies[node])
        group = np.arange(len(every))
        while True:
            before = group.copy()
            np.minimum.at(group, a, before[b])
            np.minimum.at(group, b, before[a])
            group = group[group]
            if (group == before).all():
                break
        return pa.table({"id": every, "n_links": n_links, "other": every[group]})

    shard = F.pmod(F.xxhash64("id"), F.col("shards"))
    graphs = dealt.withColumn("shard", shard).groupBy("width", "shard", "blocks").applyInArrow(
        lambda key, nodes: build(key, nodes), "width int, shard long, blocks long, part int, data binary").checkpoint()
    held = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = dealt.select("width", "id", "embedding", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    found = held.groupBy("width", "shard", "block").cogroup(asked.groupBy("width", "shard", "block")).applyInArrow(
        lambda graph, queries: ask(graph, queries), "id long, n_links long, other long").checkpoint()
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = distinct.join(found.groupBy("id").agg(F.sum("n_links").alias("n")), "id", "left").join(groups, "id", "left") \
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark, tables_dir: str) -> DataFrame:
    """Links and group of each vector, whatever its label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
