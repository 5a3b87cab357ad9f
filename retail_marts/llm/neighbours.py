"""Near-duplicate vectors by hierarchical navigable small-world graphs, one for each shard.

A graph links every vector to some near ones in diverse directions. Its upper
layers hold ever fewer vectors, so a search crosses the space in a few long steps
before it looks closely. Searches for many queries advance together as rows of
NumPy arrays. Every vector asks every shard. An audit compares some queries with
a full comparison, and all beams widen until they find the wanted share of the
true links. A query whose beam fills with links is compared with its whole shard,
so that dense groups of near copies lose none.

Searches run in single precision; a cosine too near the border to be sure of is
computed anew in double precision. Equal vectors count as one, with a number of
copies. Links are counted and united in portions, and shards report counts and
components, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.unions import united
from retail_marts.llm.vectors import is_finite, matrix
from retail_marts.operators.components import connected_components
from retail_marts.session import written

LINKS = 24
BATCH = 256
COMPARED = 1 << 22  # cosines held at a time
ROUNDING = 1e-5  # more than single precision can err by


class SmallWorld:
    """Vectors in places sorted by their top layer, so every layer holds the first places."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48) -> tuple[SmallWorld, np.ndarray]:
        """The graph of unit vectors, and the order in which it holds them."""
        levels = np.floor(-np.log(1 - np.random.default_rng(0).random(len(vectors))) / np.log(LINKS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        counts = [int((levels >= k).sum()) for k in range(levels.max(initial=0) + 1)]
        graph = cls(vectors[order], [np.full((n, LINKS), -1, np.int32) for n in counts])
        for layer in reversed(range(len(counts))):
            graph._fill(layer, beam)
        return graph, order

    def _fill(self, layer: int, beam: int) -> None:
        links = self.layers[layer]
        start = 0
        while start < len(links):
            stop = min(len(links), start + min(BATCH, max(start, 64)))
            new = np.arange(start, stop)
            own = self.vectors[new]
            among = own @ own.T
            np.fill_diagonal(among, -2)
            near = np.argsort(-among, axis=1)[:, :LINKS]
            found, cosines = near + start, np.take_along_axis(among, near, 1)
            if start:
                older, older_cosines = self.search(own, beam, layer, start)
                found, cosines = np.hstack([found, older]), np.hstack([cosines, older_cosines])
            links[new] = self._diverse(found, cosines)
            # The other direction: what a place links to gets a link back, if that is among its best.
            source, target = np.repeat(new, LINKS), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            places = np.unique(target)
            old = links[places]
            source, target = np.concatenate([source, old[old >= 0]]), np.concatenate([target, places[np.nonzero(old >= 0)[0]]])
            pairs = np.unique(np.stack([target, source], 1), axis=0)
            cosine = np.einsum("ij,ij->i", self.vectors[pairs[:, 0]], self.vectors[pairs[:, 1]])
            best = np.lexsort((-cosine, pairs[:, 0]))
            pairs, cosine = pairs[best], cosine[best]
            rank = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
            some = rank < 2 * LINKS
            row = np.searchsorted(places, pairs[some, 0])
            found, cosines = np.full((len(places), 2 * LINKS), -1), np.full((len(places), 2 * LINKS), -2.0, np.float32)
            found[row, rank[some]], cosines[row, rank[some]] = pairs[some, 1], cosine[some]
            links[places] = self._diverse(found, cosines)
            start = stop

    def _diverse(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Of each row's finds, up to LINKS that are nearer to the row's vector than to each other, then the nearest."""
        order = np.argsort(-cosines, axis=1)
        found, cosines = np.take_along_axis(found, order, 1), np.take_along_axis(cosines, order, 1)
        out = np.full((len(found), LINKS), -1, np.int32)
        for first in range(0, len(found), BATCH):
            ids, near = found[first : first + BATCH], cosines[first : first + BATCH]
            real = near > -2
            vectors = self.vectors[np.maximum(ids, 0)]
            mutual = vectors @ vectors.transpose(0, 2, 1)
            kept = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                kept[:, k] = real[:, k] & ~((mutual[:, k] >= near[:, k, None]) & kept).any(1)
            rank = np.argsort(np.where(kept, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :LINKS]
            chosen = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(ids, rank, 1), -1)
            out[first : first + BATCH, : chosen.shape[1]] = chosen
        return out

    def search(self, queries: np.ndarray, beam: int, layer: int = 0, filled: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of up to ``beam`` near vectors of each query; place -1 has cosine -2."""
        places, cosines = [], []
        step = max(8, BATCH * 64 // max(beam, 64))
        for start in range(0, len(queries), step):
            some = queries[start : start + step]
            entry = np.zeros((len(some), 1), np.int64)
            for upper in range(len(self.layers) - 1, layer, -1):
                entry = self._beam(some, entry, 4, self.layers[upper], len(self.layers[upper]))[0]
            found = self._beam(some, entry, beam, self.layers[layer], filled or len(self.layers[layer]))
            places.append(found[0])
            cosines.append(found[1])
        return np.vstack(places), np.vstack(cosines)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, beam: int, links: np.ndarray, filled: int) -> tuple[np.ndarray, np.ndarray]:
        count, at_once = len(queries), max(2, beam // 12)
        seen = np.zeros((count, filled + 1), bool)  # the last column stands for no place
        ids, near, fresh = np.full((count, beam), -1), np.full((count, beam), -2.0, np.float32), np.zeros((count, beam), bool)
        rows, reached = np.arange(count), np.where(entry < filled, entry, -1)
        while len(rows):
            reached = np.sort(reached, axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            reached[seen[rows[:, None], reached]] = -1
            seen[rows[:, None], reached] = True
            seen[:, -1] = False
            cosine = np.einsum("ij,ikj->ik", queries[rows], self.vectors[np.maximum(reached, 0)])
            cosine[reached < 0] = -2
            all_ids, all_near = np.hstack([ids[rows], reached]), np.hstack([near[rows], cosine])
            all_fresh = np.hstack([fresh[rows], reached >= 0])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_near, best, 1)
            fresh[rows] = np.take_along_axis(all_fresh, best, 1)

            rows = rows[fresh[rows].any(1)]
            open_ = np.where(fresh[rows], near[rows], -3)
            nearest = np.argpartition(-open_, min(at_once, beam) - 1, axis=1)[:, :at_once]
            taken = np.take_along_axis(fresh[rows], nearest, 1)
            place = np.where(taken, np.take_along_axis(ids[rows], nearest, 1), -1)
            fresh[rows[:, None], nearest] = False
            reached = np.where(place[:, :, None] >= 0, links[place], -1).reshape(len(rows), nearest.shape[1] * LINKS).astype(np.int64)
            reached[reached >= filled] = -1
        return ids, near


def links_within(
    graph: SmallWorld, queries: np.ndarray, least: float, own: np.ndarray, recall: float = 0.99, beam: int = 32, audited: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place of the query, place in the graph, cosine) in portions, for cosines of ``least`` or more.

    ``own`` is where each query itself stands in the graph, or -1. A vector is
    no link of its own, and finding it says nothing about the recall. A query
    that finds links in half its beam stands in a dense group, where a graph
    can't tell whether it has seen all. It is compared with the whole graph.
    """
    size = len(graph.vectors)
    chosen = np.unique(np.linspace(0, len(queries) - 1, min(audited, len(queries))).astype(int))
    dense = np.zeros(len(queries), bool)

    def compared(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        step = max(1, COMPARED // size)
        for k in range(0, len(rows), step):
            some = rows[k : k + step]
            cosines = queries[some] @ graph.vectors.T
            here = np.nonzero(own[some] >= 0)[0]
            cosines[here, own[some[here]]] = -2
            row, place = np.nonzero(cosines >= least)
            yield some[row], place, cosines[row, place]

    while True:
        width, found = min(beam, size), []
        rows, step = np.nonzero(~dense)[0], max(1, COMPARED // width)
        for k in range(0, len(rows), step):
            some = rows[k : k + step]
            places, cosines = graph.search(queries[some], width)
            hits = (cosines >= least) & (places != own[some, None])
            full = 2 * hits.sum(1) >= width
            dense[some[full]] = True
            row, column = np.nonzero(hits & ~full[:, None])
            found.append((some[row], places[row, column], cosines[row, column]))
        query = np.concatenate([np.zeros(0, int), *(q for q, _, _ in found)])
        # Most vectors have no links, so the audit also takes some that have.
        linked = np.unique(query)
        audit = np.union1d(chosen[~dense[chosen]], linked[:: max(1, len(linked) // audited)][:audited])
        true = sum(len(place) for _, place, _ in compared(audit))
        if np.isin(query, audit).sum() >= recall * true:
            break
        if width == size:
            dense[:], found = True, []
            break
        beam *= 2
    yield from found
    yield from compared(np.nonzero(dense)[0])


def near_vectors(
    df: DataFrame, key: str, vector: str, least_cosine: float, shard_rows: int = 1 << 16, least_shards: int = 4, query_rows: int = 1 << 14
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows link if the cosine of their vectors is at least ``least_cosine``.
    ``n_links`` counts a row's links, ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks the row that has it. Rows whose
    vector is null, empty, zero or holds null or non-finite components link with
    nothing. Keys are whole numbers; of rows with one key and different vectors,
    each counts.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    valid = is_finite("v") & F.exists("v", lambda x: x != 0)
    distinct = written(rows.where(valid).groupBy("v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    shards, blocks = max(least_shards, 1 + total // shard_rows), 1 + total // query_rows
    hashed = lambda salt, count: F.pmod(F.xxhash64("rep", F.lit(salt)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def unit(table: pa.Table) -> np.ndarray:
        vectors = matrix(table.column("v"), width)
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def index(table: pa.Table) -> pa.Table:
        graph, order = SmallWorld.build(unit(table).astype(np.float32))
        top = np.sum([np.arange(len(order)) < len(layer) for layer in graph.layers], axis=0)
        links = [b"".join(layer[n].tobytes() for layer in graph.layers[: top[n]]) for n in range(len(order))]
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))).append_column("links", pa.array(links, pa.binary()))

    element = distinct.schema["v"].dataType.simpleString()
    graphs = written(
        distinct.withColumn("shard", hashed(0, shards)).groupBy("shard").applyInArrow(
            index, f"v {element}, rep long, copies long, shard int, place long, links binary"
        ),
        "vectors",
    )

    def ask(homes: pa.Table, asking: pa.Table) -> pa.Table:
        kinds = {"rep": pa.int64(), "links": pa.int64(), "link": pa.int64()}
        if not len(homes) or not len(asking):
            return pa.table({n: pa.array([], k) for n, k in kinds.items()})
        homes = homes.sort_by("place")
        links = [np.frombuffer(b, np.int32).reshape(-1, LINKS) for b in homes.column("links").to_pylist()]
        layers = [np.stack([own[k] for own in links if len(own) > k]) for k in range(len(links[0]))]
        there, here = unit(homes), unit(asking)
        ids, home_ids = asking.column("rep").to_numpy(), homes.column("rep").to_numpy()
        order = np.argsort(home_ids)
        at = order[np.minimum(np.searchsorted(home_ids, ids, sorter=order), len(order) - 1)]
        own = np.where(home_ids[at] == ids, at, -1)
        copies, counts = homes.column("copies").to_numpy(), np.zeros(len(ids), np.int64)
        names, at = np.unique(np.concatenate([ids, home_ids]), return_inverse=True)
        asked, held = at[: len(ids)], at[len(ids) :]
        linked = np.zeros(len(names), bool)

        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            graph = SmallWorld(there.astype(np.float32), layers)
            for query, place, cosine in links_within(graph, here.astype(np.float32), least_cosine - ROUNDING, own):
                near = np.nonzero(cosine < least_cosine + ROUNDING)[0]
                true = np.ones(len(query), bool)
                for k in range(0, len(near), 4096):
                    some = near[k : k + 4096]
                    true[some] = np.einsum("ij,ij->i", here[query[some]], there[place[some]]) >= least_cosine
                query, place = query[true], place[true]
                counts[:] += np.bincount(query, copies[place], len(ids)).astype(np.int64)
                linked[asked[query]] = linked[held[place]] = True
                yield asked[query], held[place]

        root = united(len(names), links())
        total = np.zeros(len(names), np.int64)
        total[asked] = counts
        return pa.table({"rep": names[linked], "links": total[linked], "link": names[root[linked]]})

    left = graphs.withColumn("block", every(blocks)).groupBy("shard", "block")
    right = distinct.select("v", "rep", hashed(1, blocks).alias("block"), every(shards).alias("shard")).groupBy("shard", "block")
    found = written(left.cogroup(right).applyInArrow(ask, "rep long, links long, link long"), "vectors")
    labels = connected_components(found, "rep", "link")
    totals = found.groupBy("rep").agg(F.sum("links").alias("others"))
    groups = written(
        distinct.join(totals, "rep", "left").join(labels, "rep", "left").select(
            "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("label", "rep").alias("component_id")
        ),
        "vectors",
    )
    return rows.join(groups.withColumnRenamed("v", "_v"), F.when(valid, F.col("v")) == F.col("_v"), "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
