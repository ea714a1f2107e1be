"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors sampled from the table are the medoids of overlapping shards: each vector joins the shards
of its nearest medoids.  Since medoids are sampled in proportion to density, no shard outgrows the
others.  Every shard builds a flat graph whose edges are pruned so that greedy walks make progress;
the adjacency lists that a vector has in its shards are united.  A search walks from the medoid and
from the vector itself to its surroundings and then expands over all vectors in range.

A dense group spans many shards, so each vector is searched for in every shard whose medoid lies
within twice the range, and in those of its nearest medoids.  Each partner counts in its home shard
alone.  Links are verified in double precision, and recall is audited against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.llm.graph import connected_components, spanning_forest
from modwarden.session import cut_lineage

SHARD_ROWS = 4000
#: Bounds what is sent to each task; beyond it shards grow instead.
MOST_MEDOIDS = 65_536
OVERLAP = 3
DEGREE = 16
PROJECTIONS = 8
BEAM = 24
#: Longer edges are kept if they shorten the way by this factor.
ALPHA = 1.2
#: Range expansion also passes through vectors this much less similar than a link needs.
SLACK = 0.03
AUDITED = 256
QUERIES_AT_ONCE = 512
GUEST_EDGES = 8


def _unit(vectors) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


# -- one shard -------------------------------------------------------------------------------

def greedy_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``BEAM`` most similar points that greedy walks find for each query, -1 where there are fewer.

    ``starts`` holds the positions each walk begins at.
    """
    rows = np.arange(len(queries))
    beam = np.full((len(queries), BEAM), -1)
    beam[:, :starts.shape[1]] = starts
    score = np.where(beam >= 0, np.einsum("qd,qbd->qb", queries, points[beam]), -2.0)
    done = beam < 0
    while not done.all():
        at = np.where(done, -3.0, score).argmax(axis=1)
        live = ~done[rows, at]
        done[rows, at] = True
        near = np.where(live[:, None], edges[beam[rows, at]], -1)
        near_score = np.where(near >= 0, np.einsum("qd,qrd->qr", queries, points[near]), -2.0)
        beam, score = np.concatenate((beam, near), 1), np.concatenate((score, near_score), 1)
        done = np.concatenate((done, near < 0), 1)
        # a point met twice keeps the place where it was expanded
        order = np.lexsort((~done, beam), axis=1)
        beam, score, done = (np.take_along_axis(x, order, 1) for x in (beam, score, done))
        again = np.concatenate((np.zeros((len(rows), 1), bool), beam[:, 1:] == beam[:, :-1]), 1)
        score, done, beam = np.where(again, -2.0, score), done | again, np.where(again, -1, beam)
        best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, done = (np.take_along_axis(x, best, 1) for x in (beam, score, done))
    return beam


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` edges per owner: the nearest candidate, then those that no chosen edge leads towards."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    alive = (candidates >= 0) & (candidates != owners[:, None])
    vectors = points[candidates]
    away = 1 - np.einsum("qd,qcd->qc", points[owners], vectors)
    between = 1 - vectors @ vectors.transpose(0, 2, 1)
    rows, kept = np.arange(len(owners)), np.full((len(owners), DEGREE), -1)
    for k in range(DEGREE):
        if not alive.any():
            break
        chosen = np.where(alive, away, np.inf).argmin(axis=1)
        kept[:, k] = np.where(alive.any(axis=1), candidates[rows, chosen], -1)
        alive &= ALPHA * between[rows, chosen] > away
        alive[rows, chosen] = False
    return kept


def first_edges(points: np.ndarray) -> np.ndarray:
    """Neighbours in the orders of random projections, where near vectors tend to stand side by side."""
    n = len(points)
    edges = np.empty((n, 2 * PROJECTIONS), np.int64)
    directions = np.random.default_rng(n).standard_normal((points.shape[1], PROJECTIONS)).astype(points.dtype)
    for k, order in enumerate(np.argsort(points @ directions, axis=0).T):
        edges[order, 2 * k], edges[order, 2 * k + 1] = np.roll(order, 1), np.roll(order, -1)
    return edges


def build_graph(points: np.ndarray, medoid: int) -> np.ndarray:
    """Edges of each point: found by searching the graph so far, pruned, and mended with their reverse.

    The first edges stay beside them.  They are the ways across a dense group, where the pruned
    ones lead only to the closest of very many close points.
    """
    n = len(points)
    edges = first = first_edges(points)
    for _ in range(2):
        found = np.empty((n, DEGREE), np.int64)
        for at in range(0, n, QUERIES_AT_ONCE):
            own = np.arange(at, min(n, at + QUERIES_AT_ONCE))
            reached = greedy_search(points, edges, points[own], np.stack((np.full(len(own), medoid), own), 1))
            found[own] = robust_prune(points, own, np.concatenate((reached, edges[own]), 1))
        source, target = np.repeat(np.arange(n), DEGREE), found.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back, pruned = np.full((n, 2 * DEGREE), -1), np.empty((n, DEGREE), np.int64)
        back[target[place < 2 * DEGREE], place[place < 2 * DEGREE]] = source[place < 2 * DEGREE]
        for at in range(0, n, QUERIES_AT_ONCE):
            own = np.arange(at, min(n, at + QUERIES_AT_ONCE))
            pruned[own] = robust_prune(points, own, np.concatenate((found[own], back[own]), 1))
        edges = pruned
    return np.concatenate((edges, first), 1)


def in_range(points: np.ndarray, exact: np.ndarray, edges: np.ndarray, own: np.ndarray, medoid: int,
             least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``own``, point) of cosine ``least`` or more that a range-expanding search finds."""
    n = len(points)
    seeds = greedy_search(points, edges, points[own], np.stack((np.full(len(own), medoid), own), 1))
    seen = np.zeros((len(own), n), bool)
    seen[np.arange(len(own)), own] = True
    query, point = np.nonzero(seeds >= 0)[0], seeds[seeds >= 0]
    query, point = np.concatenate((np.arange(len(own)), query)), np.concatenate((own, point))
    found = []
    first = True
    while len(query):
        if not first:
            near = edges[point]
            query, point = np.repeat(query, near.shape[1]), near.ravel()
        fresh = np.unique((query * n + point)[point >= 0])
        query, point = fresh // n, fresh % n
        new = ~seen[query, point] | (first & (point == own[query]))
        query, point = query[new], point[new]
        seen[query, point] = True
        close = np.einsum("ij,ij->i", points[own[query]], points[point]) >= least - SLACK
        query, point, first = query[close], point[close], False
        found.append((query, point))
    query, point = (np.concatenate(x) for x in zip(*found))
    linked = np.einsum("ij,ij->i", exact[own[query]], exact[point]) >= least
    linked &= point != own[query]
    return query[linked], point[linked]


# -- the table -------------------------------------------------------------------------------

def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is not null or zero and has only finite components."""
    v = F.col(vector_col).cast("array<double>")
    fine = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.coalesce(fine, F.lit(False))).select(F.col(id_col).alias("vec_id"), v.alias("vector"))


def _medoids(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Sampled vectors by their length, at least one for any table with rows."""
    wanted = min(MOST_MEDOIDS, -(-nodes.count() * OVERLAP // SHARD_ROWS))
    sample = nodes.select("vector").orderBy(F.xxhash64("node"), "node").limit(wanted).toPandas().vector
    return {size: _unit(group) for size, group in sample.groupby(sample.map(len))}


def _deal(nodes: DataFrame, medoids: dict[int, np.ndarray], reach: int, least: float) -> DataFrame:
    """Each node in the shards of its ``reach`` nearest medoids, and of all within twice the range.

    ``rank`` 0 is its home; it belongs to the graphs of the first ``OVERLAP`` and is a guest in others.
    """
    near = np.cos(min(np.pi, 2 * np.arccos(np.clip(least, -1, 1)))) - 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pd.Series(batch.column(2).to_pylist())
            for size, group in vectors.groupby(vectors.map(len)):
                cosines = _unit(group) @ medoids.get(size, np.ones((1, size))).T
                order = np.argsort(-cosines, axis=1, kind="stable")
                row, rank = np.nonzero((np.arange(order.shape[1]) < reach) | (np.take_along_axis(cosines, order, 1) >= near))
                source = pa.array(group.index.to_numpy()[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order[row, rank] + (size << 32)), pa.array(rank), *(c.take(source) for c in batch.columns)],
                    ["shard", "rank", "node", "copies", "vector"])

    return nodes.select("node", "copies", "vector").mapInArrow(
        run, "shard long, rank long, node long, copies long, vector array<double>")


def _with_guests(dealt: DataFrame, edges: DataFrame) -> DataFrame:
    """The rows of each shard in parts: its graph in every part, its guests in one each, so that no part outgrows others."""
    guests = dealt.where(F.col("rank") >= OVERLAP)
    parts = F.broadcast(guests.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts")))
    members = dealt.where(F.col("rank") < OVERLAP).join(edges, "node").join(parts, "shard", "left").select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"),
        "rank", "node", "copies", "vector", "edges")
    return members.unionByName(guests.join(parts, "shard").select(
        "shard", F.pmod(F.xxhash64("node"), "parts").alias("part"), "rank", "node", "copies", "vector",
        F.array().cast("array<long>").alias("edges")))


def _medoid(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("node", ignore_index=True)
    points, nodes = _unit(shard.vector).astype(np.float32), shard.node.to_numpy()
    edges = build_graph(points, _medoid(points))
    return pd.DataFrame({"node": nodes, "edges": [nodes[e[e >= 0]] for e in edges]})


def _search(least: float, exhaustive: bool):
    """Links of a part's rows with vectors at home in its shard; ``exhaustive`` compares with each of them."""
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(guest=shard["rank"] >= OVERLAP).sort_values(["guest", "node"], ignore_index=True)
        exact, nodes = _unit(shard.vector), shard.node.to_numpy()
        size = int((~shard.guest).sum())
        weight = np.where(shard["rank"] == 0, shard.copies, 0)
        points, members = exact.astype(np.float32), nodes[:size]
        edges = np.full((len(nodes), max(GUEST_EDGES, *(len(e) for e in shard.edges))), -1)
        for row, e in enumerate(shard.edges[:size]):
            at = np.minimum(np.searchsorted(members, e), size - 1)
            here = at[members[at] == e]
            edges[row, :len(here)] = here
        some = np.arange(0, size, max(1, size // 256))  # where guests enter the graph: the nearest of a few
        for at in range(size, len(nodes), QUERIES_AT_ONCE):
            entries = some[np.argsort(-points[at:at + QUERIES_AT_ONCE] @ points[some].T, axis=1)[:, :GUEST_EDGES]]
            edges[at:at + QUERIES_AT_ONCE, :entries.shape[1]] = entries
        links, medoid = np.zeros(len(nodes), np.int64), _medoid(points[:size])
        left = right = np.zeros(0, np.int64)
        asking = np.arange(0 if shard.part[0] == 0 else size, len(nodes))
        for at in range(0, len(asking), QUERIES_AT_ONCE):
            own = asking[at:at + QUERIES_AT_ONCE]
            if exhaustive:
                query, point = np.nonzero(exact[own] @ exact[:size].T >= least)
                query, point = query[point != own[query]], point[point != own[query]]
            else:
                query, point = in_range(points, exact, edges, own, medoid, least)
            np.add.at(links, own[query], weight[point])
            left, right = spanning_forest(len(nodes), np.concatenate((left, own[query])), np.concatenate((right, point)))
        root = np.arange(len(nodes))
        root[left] = right
        kept = (links > 0) | (root != np.arange(len(nodes)))
        return pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})[kept]

    return run


def audit_recall(nodes: DataFrame, found: DataFrame, least: float) -> float:
    """Share of the links of ``AUDITED`` sampled nodes, as brute force counts them, that ``found`` has."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(AUDITED).join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").fillna(0, "links").toPandas()
    by_size = {size: (_unit(g.vector), g.node.to_numpy()) for size, g in sample.groupby(sample.vector.map(len))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, total = pd.Series(batch.column(2).to_pylist()), 0
            for size, group in vectors.groupby(vectors.map(len)):
                queries, ids = by_size.get(size, (np.zeros((0, size)), np.zeros(0, np.int64)))
                linked = queries @ _unit(group).T >= least
                linked &= ids[:, None] != batch.column(0).to_numpy()[group.index]
                total += int((linked @ batch.column(1).to_numpy()[group.index]).sum())
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["links"])

    there = nodes.select("node", "copies", "vector").mapInArrow(run, "links long").agg(F.sum("links")).first()[0]
    return min(1.0, float(sample.links.sum()) / there) if there else 1.0


def similar_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.95,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Two vectors are linked if their cosine is ``least`` or more; ``component_id`` is the smallest
    id reachable over links.  Equal vectors are searched once and counted as often as they occur.
    Vectors that are null, zero, not finite, or of another length link with nothing.  If the audit
    finds less than ``recall`` of the links, each vector is searched for in more shards, at last in
    all and by comparison with every vector there.  No result comes back that fails the audit.
    """
    known = usable(vectors, id_col, vector_col)
    groups = cut_lineage(known.groupBy("vector").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")))
    medoids, reach, exhaustive, edges = _medoids(groups), OVERLAP, False, None
    while True:
        dealt = cut_lineage(_deal(groups, medoids, reach, least))
        if edges is None:
            lists = dealt.where(F.col("rank") < OVERLAP).groupBy("shard").applyInPandas(_build, "node long, edges array<long>")
            edges = cut_lineage(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
        found = cut_lineage(_with_guests(dealt, edges).groupBy("shard", "part").applyInPandas(
            _search(least, exhaustive), "node long, links long, root long"))
        if (share := audit_recall(groups, found, least)) >= recall:
            break
        if exhaustive:
            raise RuntimeError(f"the audit finds only {share:.3f} of the links, {recall} are asked for")
        exhaustive = reach >= max(map(len, medoids.values()))
        reach *= 4
    roots = connected_components(found.select("node", "root"), "node", "root")
    nodes = cut_lineage(groups.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left").select(
        "vector", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"), F.coalesce("root", "node").alias("component_id")))
    counted = known.join(nodes, "vector").select("vec_id", "n_links", "component_id")
    rest = vectors.select(F.col(id_col).alias("vec_id")).join(counted.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return counted.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
