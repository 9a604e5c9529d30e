"""Approximate nearest neighbours by cosine, with a small-world graph for each shard.

Vectors are dealt into shards of a fixed size. Each shard gets a hierarchical navigable
small-world graph: every vector links to near ones in several directions, a few also on
sparser upper layers, and a search descends the layers greedily. A graph is stored as
flat arrays of neighbour numbers. Queries go to all shards in blocks, and the best of
all shards are merged.

Equal vectors of a shard are one node with its smallest ids, so that a vector repeated
many times cannot cut the graph apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

SHARD_VECTORS = 4096
QUERY_BLOCK = 8192
LINKS = 16  # twice as many on the lowest layer
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
BATCH = 256


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query from its ``entry`` nodes, best
    first, with their similarity. All queries take a step at once: each looks at the
    neighbours of its nearest node that it has not looked at yet."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # missing neighbours are -1
    nodes = np.full((n, width), -1)
    near = np.full((n, width), -np.inf)
    nodes[:, : entry.shape[1]] = entry
    near[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("nkd,nd->nk", vectors[entry], queries), -np.inf)
    seen[rows, entry] = True
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        open_near = np.where(done[active], -np.inf, near[active])
        best = open_near.argmax(axis=1)
        has = open_near[np.arange(len(active)), best] > -np.inf
        active, best = active[has], best[has]
        done[active, best] = True
        found = links[nodes[active, best]]
        found = np.where(seen[active[:, None], found], -1, found)
        seen[active[:, None], found] = True
        near_found = np.where(found >= 0, np.einsum("nkd,nd->nk", vectors[found], queries[active]), -np.inf)
        all_nodes = np.concatenate([nodes[active], found], axis=1)
        all_near = np.concatenate([near[active], near_found], axis=1)
        all_done = np.concatenate([done[active], found < 0], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        pick = np.arange(len(active))[:, None]
        nodes[active], near[active], done[active] = all_nodes[pick, order], all_near[pick, order], all_done[pick, order]
    return nodes, near


def spread_links(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of candidates sorted by similarity, those nearer to the new node than to any
    already chosen, so that links lead in different directions; -1 for none."""
    chosen = np.zeros(nodes.shape, bool)
    between = np.einsum("nkd,njd->nkj", vectors[nodes], vectors[nodes])
    for k in range(nodes.shape[1]):
        blocked = (np.where(chosen, between[:, k], -np.inf) > near[:, k, None]).any(axis=1)
        chosen[:, k] = (nodes[:, k] >= 0) & ~blocked & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    rows = np.arange(len(nodes))[:, None]
    links = np.where(chosen[rows, order], nodes[rows, order], -1)
    return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, seed: int = 3) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the lowest first. Nodes are sorted by their top
    layer, so a layer's nodes are the first ones and node 0 is the way in."""
    n = len(vectors)
    levels = np.sort((-np.log(np.random.default_rng(seed).uniform(1e-12, 1, n)) / math.log(LINKS)).astype(int))[::-1]
    graph = []
    for level in range(levels[0] + 1):
        graph.append(np.full((int((levels >= level).sum()), LINKS * (1 if level else 2)), -1))
    start = 0
    while start < n:
        end = min(n, start + min(BATCH, max(1, start)))
        new = np.arange(start, end)
        entry = np.zeros((len(new), 1), int)
        for level in reversed(range(len(graph))):
            links = graph[level]
            here = new[new < len(links)]
            if start and start <= len(links):
                width = BUILD_WIDTH if len(here) else 1
                found, near = search_layer(vectors[: len(links)], links, vectors[new], entry, width)
                entry = found[:, :1]
            else:
                found, near = np.full((len(new), 1), -1), np.full((len(new), 1), -np.inf)
                if start:
                    found, near = entry, np.einsum("nkd,nd->nk", vectors[entry], vectors[new])
            if not len(here):
                continue
            # nodes added together also see each other
            mates = vectors[here] @ vectors[here].T
            np.fill_diagonal(mates, -np.inf)
            nodes = np.concatenate([found[: len(here)], np.where(mates > -np.inf, here[None, :], -1)], axis=1)
            near = np.concatenate([near[: len(here)], mates], axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            rows = np.arange(len(here))[:, None]
            links[here] = spread_links(vectors, nodes[rows, order], near[rows, order], links.shape[1])
            link_back(vectors, links, here)
        start = end
    return graph


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new nodes link to them too, keeping the best spread ones."""
    source, target = np.repeat(new, links.shape[1]), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    touched, firsts = np.unique(target[order], return_index=True)
    if not len(touched):
        return
    groups = np.split(source[order], firsts[1:])
    most = max(map(len, groups))
    added = np.array([np.pad(g, (0, most - len(g)), constant_values=-1) for g in groups])
    nodes = np.concatenate([links[touched], np.where((added[:, :, None] == links[touched][:, None]).any(axis=2), -1, added)], axis=1)
    near = np.where(nodes >= 0, np.einsum("nkd,nd->nk", vectors[nodes], vectors[touched]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    rows = np.arange(len(touched))[:, None]
    links[touched] = spread_links(vectors, nodes[rows, order], near[rows, order], links.shape[1])


def search_graph(vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """Nodes near each query, best first; -1 where fewer are found."""
    entry = np.zeros((len(queries), 1), int)
    for links in reversed(graph[1:]):
        entry = search_layer(vectors[: len(links)], links, queries, entry, 1)[0]
    return search_layer(vectors, graph[0], queries, entry, width)[0]


def index_shard(keep: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """One row for a shard: its distinct vectors, their ids and the neighbour arrays."""

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        raw = np.array(rows["vector"].tolist(), np.float64)
        _, first, node = np.unique(raw, axis=0, return_index=True, return_inverse=True)
        shuffled = np.random.default_rng(len(first)).permutation(len(first))
        raw, node = raw[first[shuffled]], np.argsort(shuffled)[node.ravel()]
        ids = pd.Series(rows["vec_id"].to_numpy()).groupby(node).agg(lambda s: s.tolist()[:keep])
        graph = build_graph(unit_rows(raw))
        flat = np.concatenate([g.ravel() for g in graph]).astype("<i4")
        return pd.DataFrame({
            "dims": key[0], "shard": key[1], "vectors": [raw.tobytes()], "ids": [np.concatenate(ids.tolist()).tolist()],
            "ids_of_node": [ids.map(len).tolist()], "nodes_of_layer": [[len(g) for g in graph]], "links": [flat.tobytes()],
        })

    return index


def search_shard(k: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best ``k`` of a shard for each query of a block."""

    def search(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        for s in shard.itertuples():
            raw = np.frombuffer(s.vectors).reshape(-1, key[0])
            vectors, flat, graph = unit_rows(raw), np.frombuffer(s.links, "<i4").astype(int), []
            for level, n in enumerate(s.nodes_of_layer):
                width = LINKS * (1 if level else 2)
                graph.append(flat[: n * width].reshape(n, width))
                flat = flat[n * width :]
            ends = np.cumsum(s.ids_of_node)
            for part in np.array_split(np.arange(len(queries)), max(1, len(queries) // 512)):
                asked = queries.iloc[part]
                targets = unit_rows(np.array(asked["vector"].tolist(), np.float64))
                for query, target, nodes in zip(asked["vec_id"], targets, search_graph(vectors, graph, targets)):
                    nodes = nodes[nodes >= 0]
                    scores = (vectors[nodes] * target).sum(axis=1)
                    found = sorted((-score, i) for score, node in zip(scores.tolist(), nodes) for i in s.ids[ends[node] - s.ids_of_node[node] : ends[node]] if i != query)
                    out += [(query, i, -score) for score, i in found[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows with ``is_query``
    and never find themselves. Equal scores rank by ``vec_id``. Vectors that are null,
    zero or hold a null, infinite or not-a-number component take no part, and vectors
    are compared with those of their own length only.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked")).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = rows.withColumn("dims", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, math.ceil(total / shard_vectors)), max(1, math.ceil(asked / QUERY_BLOCK))
    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    index = stored(
        rows.withColumn("shard", deal(1, shards)).repartition(shards, "dims", "shard").groupBy("dims", "shard").applyInPandas(
            index_shard(k + 1),
            "dims int, shard int, vectors binary, ids array<long>, ids_of_node array<int>, nodes_of_layer array<int>, links binary",
        ),
        "vector-graphs",
    )
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asked").select("dims", "vec_id", "vector", deal(2, blocks).alias("block"), each(shards).alias("shard"))
    found = (
        queries.groupBy("dims", "shard", "block")
        .cogroup(index.withColumn("block", each(blocks)).groupBy("dims", "shard", "block"))
        .applyInPandas(search_shard(k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
