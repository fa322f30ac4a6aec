"""Near-duplicate embeddings by search in a flat, robust-pruned neighbour graph.

Every vector lives in the shard of its nearest sampled centre, where a graph is
built whose neighbour lists are pruned so that no neighbour hides behind a closer
one. A vector searches all shards that can hold a vector within range of it, so
a crowd may spread over any number of them. A greedy search from the shard's
medoid finds its surroundings, and goes on through the graph for as long as it
meets vectors within range. A part of the searches is audited against all pairs,
which replace them where they missed links. Every link found is confirmed in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.components import connected_components
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

THRESHOLD = 0.98

# Vectors for each centre, and vectors from which a crowded shard is split; then each
# part is searched by all vectors that search the shard, so many of them at a time.
SHARD_VECTORS = 1000
LARGEST_SHARD = 4000

NEIGHBOURS = 16
CANDIDATES = 48
LONGEST_LIST = 3 * NEIGHBOURS
PRUNING = 1.2
BEAM = 24

# Pairs of query and vector that are compared in one step of a walk.
STEP_PAIRS = 200_000

# One of so many searches is audited, and this part of its links must have been found.
AUDITED = 8
LEAST_RECALL = 0.99

VECTOR = "id long, label string, copies long, vector binary"


def robust_prune(vectors: np.ndarray) -> np.ndarray:
    """Neighbour lists (-1 where shorter) of unit vectors.

    From the nearest on, a candidate is kept unless a kept one is closer to it,
    by the pruning factor, than the vector itself.
    """
    n = len(vectors)
    k = min(CANDIDATES, n - 1)
    lists = np.full((n, NEIGHBOURS), -1, np.int32)
    if k < 1:
        return lists
    for low in range(0, n, 256):
        rows = np.arange(low, min(low + 256, n))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -2
        order = np.argpartition(-near, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, 1), axis=1), 1)
        distance = np.sqrt(np.clip(2 - 2 * np.take_along_axis(near, order, 1), 0, None))
        between = np.sqrt(np.clip(2 - 2 * np.einsum("rid,rjd->rij", vectors[order], vectors[order]), 0, None))
        open_, count = np.ones(order.shape, bool), np.zeros(len(rows), np.int32)
        for i in range(k):
            take = open_[:, i] & (count < NEIGHBOURS)
            lists[rows[take], count[take]] = order[take, i]
            count += take
            open_ &= ~(take[:, None] & (PRUNING * between[:, i] <= distance))
    return lists


def range_search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Members within range of every query, found by walking the graph from the medoid."""
    n = len(vectors)
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    found = []
    for low in range(0, len(queries), 512):
        block = queries[low:low + 512]
        rows = np.arange(len(block))[:, None]
        seen = np.zeros((len(block), n + 1), bool)  # the last column stands for missing neighbours
        seen[:, [medoid, n]] = True
        beam = np.full((len(block), BEAM), n)
        beam[:, 0] = medoid
        near = np.full((len(block), BEAM), -2.0, np.float32)
        near[:, 0] = block @ vectors[medoid]
        expanded = np.zeros((len(block), n + 1), bool)
        expanded[:, n] = True
        hits = [(np.flatnonzero(near[:, 0] >= threshold), medoid)]
        hits = [np.stack([h, np.full(len(h), m)]) for h, m in hits]
        while True:
            waiting = np.where(expanded[rows, beam], -3.0, near)
            at = waiting.argmax(axis=1)
            active = np.flatnonzero(waiting[np.arange(len(block)), at] > -3)
            if not len(active):
                break
            node = beam[active, at[active]]
            expanded[active, node] = True
            around = graph[node]
            around = np.where(around < 0, n, around)
            fresh = ~seen[active[:, None], around]
            seen[active[:, None], around] = True
            around = np.where(fresh, around, n)
            close = np.einsum("qd,qnd->qn", block[active], vectors[np.minimum(around, n - 1)])
            close = np.where(around == n, -2.0, close).astype(np.float32)
            q, c = np.nonzero(close >= threshold)
            hits.append(np.stack([active[q], around[q, c]]))
            ids, values = np.hstack([beam[active], around]), np.hstack([near[active], close])
            best = np.argpartition(-values, BEAM - 1, axis=1)[:, :BEAM]
            beam[active], near[active] = np.take_along_axis(ids, best, 1), np.take_along_axis(values, best, 1)
        # The beam is narrow; from here on the range itself bounds the walk.
        found_pairs = [np.hstack(hits)]
        waiting = found_pairs[:]
        slice_ = max(1, STEP_PAIRS // graph.shape[1])
        while waiting:
            frontier = waiting.pop()
            if frontier.shape[1] > slice_:
                waiting.append(frontier[:, slice_:])
                frontier = frontier[:, :slice_]
            q, node = frontier[:, ~expanded[frontier[0], frontier[1]]]
            expanded[q, node] = True
            around = graph[node]
            q, around = np.repeat(q, around.shape[1]), around.ravel()
            keep = around >= 0
            q, around = q[keep], around[keep]
            keep = ~seen[q, around]
            q, around = np.unique(np.stack([q[keep], around[keep]]), axis=1)
            seen[q, around] = True
            inside = np.einsum("pd,pd->p", block[q], vectors[around]) >= threshold
            if inside.any():
                waiting.append(np.stack([q[inside], around[inside]]))
                found_pairs.append(waiting[-1])
        pairs = np.hstack(found_pairs)
        order = np.argsort(pairs[0], kind="stable")
        found += np.split(pairs[1][order], np.searchsorted(pairs[0][order], np.arange(1, len(block))))
    return found


def _unit(buffers: pd.Series) -> np.ndarray:
    vectors = np.stack([np.frombuffer(b, np.float64) for b in buffers])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    lists = robust_prune(_unit(shard.vector).astype(np.float32))
    # Links of both directions keep vectors reachable; a crowd's hub keeps a bounded list.
    both = [row[row >= 0].tolist() for row in lists]
    for k, near in enumerate(lists):
        for j in near[near >= 0].tolist():
            if len(both[j]) < LONGEST_LIST and k not in both[j]:
                both[j].append(k)
    ids = shard.id.to_numpy()
    return shard.assign(near=[ids[near] for near in both])


def audited_search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Members within range of every query: by walks or, where those miss too many, by all pairs.

    A walk looks at the neighbours of every member within range. In a crowd that
    is more work than to compare all pairs, so there no walk is tried.
    """
    there = np.count_nonzero(queries[::AUDITED] @ vectors.T >= threshold)
    if there * NEIGHBOURS < len(queries[::AUDITED]) * len(vectors):
        found = range_search(queries, vectors, graph, threshold)
        if sum(map(len, found[::AUDITED])) >= LEAST_RECALL * there:
            return found
    return [np.flatnonzero(row) for row in queries @ vectors.T >= threshold]


def _search(threshold: float):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        """Links between the shard's nodes and the other rows, which are its queries."""
        nodes, queries = shard[shard.node], shard[~shard.node]
        if not len(nodes) or not len(queries):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        ids, copies, members = nodes.id.to_numpy(), nodes.copies.to_numpy(), _unit(nodes.vector)
        place = {i: k for k, i in enumerate(ids.tolist())}
        graph = np.full((len(nodes), max(1, max(map(len, nodes.near)))), -1, np.int32)
        for k, near in enumerate(nodes.near):
            graph[k, :len(near)] = [place[i] for i in near.tolist()]
        single, counts = members.astype(np.float32), np.zeros(len(nodes), np.int64)
        group = np.arange(len(nodes))  # nodes of one number are linked already
        links = []
        for low in range(0, len(queries), 512):
            block = queries.iloc[low:low + 512]
            exact = _unit(block.vector)
            found = audited_search(exact.astype(np.float32), single, graph, threshold - 1e-4)
            for own, own_copies, visits, vector, near in zip(block.id, block.copies, block.visits, exact, found):
                near = near[members[near] @ vector >= threshold]
                near = near[ids[near] != own]
                if not len(near):
                    continue
                # A vector of another shard is not searched for from here, so its links count for both.
                if visits:
                    counts[near] += own_copies
                groups, first = np.unique(group[near], return_index=True)
                links.append((own, own, copies[near].sum()))
                links += [(own, other, 0) for other in ids[near[first]]]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        linked = np.flatnonzero(counts)
        links += zip(ids[linked], ids[linked], counts[linked])
        return pd.DataFrame(links, columns=["a", "b", "n"], dtype="int64")
    return search


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes; null for those that can have no link."""
    for batch in batches:
        found = []
        for vector in batch.pop("embedding"):
            values = None if vector is None else np.array(vector, np.float64)
            good = values is not None and values.size and np.isfinite(values).all() and np.abs(values).max() > 0
            found.append((values / np.abs(values).max()).tobytes() if good else None)
        yield batch.assign(vector=pd.Series(found, index=batch.index, dtype=object))


def near_vector_components(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and classes of near-duplicate vectors of the same label.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``; further columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors with cosine >= threshold),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (whether
    it is the row's own id). Vectors that are null, empty, zero or not finite, and
    rows without label or id, have no links. Vectors of different length are never
    compared. An empty table gives an empty result.
    """
    shared_dir(spark)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
            .mapInPandas(_usable, "vec_id long, label string, vector binary")
            .withColumn("label", F.concat("label", F.lit("/"), F.length("vector")))
            .withColumn("key", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(),
                                      F.sha2(F.concat(F.col("vector"), F.encode("label", "utf-8")), 256)))
            .checkpoint())
    # Equal vectors are one vector from here on, named by the smallest id that has it.
    distinct = (rows.where("key is not null").groupBy("key")
                .agg(F.min("vec_id").alias("id"), F.any_value("label").alias("label"),
                     F.count("*").alias("copies"), F.any_value("vector").alias("vector")).checkpoint())

    # One centre for so many vectors of a label: the list is a thousandth of the table.
    centres = distinct.where(F.pmod(F.xxhash64("id"), F.lit(SHARD_VECTORS)) == 0).select("label", "id", "vector").toPandas()
    centres = {label: (part.id.to_numpy(), _unit(part.vector)) for label, part in centres.groupby("label")}
    shared = spark.sparkContext.broadcast(centres)

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))  # the largest distance of a link

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part in batch.groupby("label"):
                if label not in shared.value:
                    yield part.assign(home=-1, shards=[[-1]] * len(part))
                    continue
                names, places = shared.value[label]
                for low in range(0, len(part), 1000):
                    rows = part.iloc[low:low + 1000]
                    near = _unit(rows.vector) @ places.T
                    home = near.argmax(axis=1)
                    # A vector on the other side of the plane between two centres is no nearer than the
                    # plane. Of two shards only the vectors of the later one search the earlier one.
                    apart = np.sqrt(np.clip(2 - 2 * places[home] @ places.T, 0, None))
                    reached = near[np.arange(len(rows)), home][:, None] - near <= reach * apart + 1e-6
                    reached &= np.arange(len(names)) <= home[:, None]
                    yield rows.assign(home=names[home], shards=[names[r] for r in reached])

    placed = distinct.select("id", "label", "copies", "vector").mapInPandas(
        assign, VECTOR + ", home long, shards array<long>").checkpoint()
    visits = placed.select("label", "home", F.explode("shards").alias("centre"))
    sizes = F.broadcast(visits.groupBy("label", "centre").agg(
        F.ceil(F.count_if(F.col("home") == F.col("centre")) / LARGEST_SHARD).cast("int").alias("parts"),
        F.ceil(F.count("*") / LARGEST_SHARD).cast("int").alias("blocks")).checkpoint())

    def numbers(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    nodes = (placed.withColumn("centre", F.col("home")).join(sizes, ["label", "centre"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .select("id", "label", "copies", "vector", "centre", "part", "blocks")
             .groupBy("label", "centre", "part")
             .applyInPandas(_build, VECTOR + ", centre long, part int, blocks int, near array<long>")
             .withColumn("block", numbers("blocks")))
    queries = (placed.withColumn("centre", F.explode("shards")).join(sizes, ["label", "centre"])
               .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int"))
               .withColumn("part", numbers("parts")))
    searched = (nodes.select("id", "label", "copies", "vector", "centre", "part", "block", "near",
                             F.lit(True).alias("node"), F.lit(False).alias("visits"))
                .union(queries.select("id", "label", "copies", "vector", "centre", "part", "block",
                                      F.lit(None).cast("array<long>").alias("near"), F.lit(False).alias("node"),
                                      (F.col("home") != F.col("centre")).alias("visits"))))
    links = (searched.groupBy("label", "centre", "part", "block")
             .applyInPandas(_search(threshold), "a long, b long, n long").checkpoint())

    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = (distinct.select("key", "id", "copies").join(counts, "id", "left")
             .join(connected_components(spark, links.where("a != b").select("a", "b")), "id", "left")
             .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    return (rows.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all ``embeddings``."""
    return near_vector_components(spark, read_table(spark, root, "embeddings"))
