"""Near copies among embeddings: all pairs within a given angle, by a metric range join.

Angles between vectors obey the triangle inequality. Pivots cut a label's vectors into
cells: every vector is at home with its nearest pivot. If two vectors lie within ``reach``
of each other, the pivot of one is at most twice ``reach`` farther from the other than that
one's own pivot. So a vector also visits the cells whose pivots are no farther than that,
and each cell finds its pairs without the others. Of two cells, only the one with the
smaller number receives visitors, so each pair is found once.

A cell with many members is compared in pairs of blocks, and equal vectors are one node
with a number of copies. A block reports how many vectors each node is linked with and one
link to the group that the node belongs to there, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.graph import connected_components
from vitalake.llm.neighbours import unit_rows, usable
from vitalake.llm.tables import stored

LEAST_COSINE = 0.93
BLOCK_VECTORS = 4096
MAX_PIVOTS = 1024
SAMPLES_PER_PIVOT = 8
ROWS_AT_ONCE = 512
CELL = ["label", "dims", "cell"]


def spread_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` vectors of the sample, each farthest from those chosen before."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(number, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def choose_pivots(nodes: DataFrame, cell_vectors: int) -> dict[tuple[int, int], np.ndarray]:
    """Pivots for each label and length with more vectors than a cell should have."""
    sizes = nodes.groupBy("label", "dims").agg(F.count("*").alias("n")).where(F.col("n") > cell_vectors)
    numbers = {(r["label"], r["dims"]): math.ceil(r["n"] / cell_vectors) for r in sizes.collect()}
    if not numbers:
        return {}
    share = int(1_000_000 * min(1.0, SAMPLES_PER_PIVOT / cell_vectors)) + 1
    drawn = nodes.join(F.broadcast(sizes.select("label", "dims")), ["label", "dims"]).where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share)
    found = drawn.select("label", "dims", "node", "vector").orderBy("node").toPandas()
    return {key: spread_pivots(unit_rows(np.array(rows["vector"].tolist())), numbers[key]) for key, rows in found.groupby(["label", "dims"])}


def cells_of(pivots: dict[tuple[int, int], np.ndarray], reach: float):
    """The cells of each vector: its home first, then the ones it visits."""

    @F.pandas_udf("array<int>")
    def cells(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(labels), dtype=object)
        dims = vectors.map(len)
        for (label, length), ends in pivots.items():
            places = np.flatnonzero((labels == label) & (dims == length))
            if not len(places):
                continue
            angles = np.arccos(np.clip(unit_rows(np.array(vectors.iloc[places].tolist())) @ ends.T, -1, 1))
            home = angles.argmin(axis=1)
            near = angles <= angles.min(axis=1)[:, None] + 2 * reach + 1e-6
            near &= np.arange(len(ends)) < home[:, None]
            for place, first, visited in zip(places, home.tolist(), near):
                out.iloc[place] = [first, *np.flatnonzero(visited).tolist()]
        return out

    return cells


def compare_blocks(least: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Links between two blocks of a cell, or within one: ``node, group, links``."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key[-2:]
        rows = rows.sort_values(["block", "node"], ignore_index=True)
        vectors, copies = unit_rows(np.array(rows["vector"].tolist())), rows["copies"].to_numpy(float)
        blocks = rows["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = left if low == high else np.flatnonzero(blocks == high)
        links, group = np.zeros(len(rows)), np.arange(len(rows))
        for start in range(0, len(left), ROWS_AT_ONCE):
            part = left[start : start + ROWS_AT_ONCE]
            near = vectors[part] @ vectors[right].T >= least
            if low == high:
                near &= right[None, :] > part[:, None]
            links[part] += near @ copies[right]
            links[right] += copies[part] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                met = np.unique(np.append(group[right[near[row]]], group[part[row]]))
                if len(met) > 1:
                    group[np.isin(group, met[1:])] = met[0]
        linked = links > 0
        return pd.DataFrame({"node": rows["node"][linked], "group": rows["node"].to_numpy()[group[linked]], "links": links[linked].astype(np.int64)})

    return compare


def find_links(nodes: DataFrame, least: float, block_vectors: int) -> DataFrame:
    """``node, group, links`` of linked ``nodes`` (``node, label, dims, vector, copies``); a
    node may have several rows, which add up."""
    cell_vectors = max(block_vectors, math.ceil(nodes.count() / MAX_PIVOTS))
    cells = cells_of(choose_pivots(nodes, cell_vectors), math.acos(least))
    placed = stored(
        nodes.select("*", F.posexplode(cells("label", "vector")).alias("visit", "cell")).withColumn("at_home", F.col("visit") == 0).drop("visit"), "vectors-in-cells"
    )
    blocks = lambda members: F.ceil(F.count_if(members) / block_vectors).cast("int")
    sizes = placed.groupBy(*CELL).agg(blocks(F.col("at_home")).alias("homes"), blocks(~F.col("at_home")).alias("visits"))
    dealt = F.xxhash64("node")
    block = F.when(F.col("at_home"), F.pmod(dealt, "homes")).otherwise(F.col("homes") + F.pmod(dealt, "visits")).cast("int")
    # blocks of vectors at home meet all blocks, visitors only those at home
    others = F.sequence(F.lit(0), F.when(F.col("at_home"), F.col("homes") + F.col("visits")).otherwise(F.col("homes")) - 1)
    pairs = (
        placed.join(sizes, CELL).where("homes > 0").withColumn("block", block).withColumn("other", F.explode(others))
        .select(*CELL, "node", "vector", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return stored(pairs.groupBy(*CELL, "low", "high").applyInPandas(compare_blocks(least), "node long, group long, links long"), "vector-links")


def find_vector_copies(vectors: DataFrame, least: float = LEAST_COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id, embedding, label``. Two vectors are linked when their labels
    are equal and their cosine is ``least`` or more. ``component_id`` is the smallest
    ``vec_id`` that links lead to, and the vector with it is ``kept``.

    Vectors that have no label, are null or zero, or hold a component that is null or not
    finite link with nothing and are kept. Vectors of different lengths are never linked.
    Repeated rows are copies of each other. An empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    can_link = F.col("label").isNotNull() & usable(F.col("vector"))
    rows = stored(rows.withColumn("vector", F.when(can_link, F.col("vector"))), "labelled-vectors")
    nodes = stored(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .select("label", "vector", "first", "copies", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("node")),
        "distinct-vectors",
    )
    found = find_links(nodes.select("node", "label", "dims", "vector", "copies"), least, block_vectors)
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("group").alias("b")), "vector-copies")
    firsts = groups.join(nodes.select("node", "first"), "node")
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = groups.join(names, "component").join(links, "node").select("node", "component_id", "links")
    facts = nodes.join(linked, "node", "left").select(
        F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"),
    )
    same = (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    component = F.when(F.col("of_label").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(facts, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )
