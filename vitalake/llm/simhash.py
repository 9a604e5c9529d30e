"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Distinct fingerprints are embedded as the number of set bits in each of their 32
two-bit segments. The Manhattan distance of two embeddings is never more than the
number of differing bits, so fingerprints at most ``max_bits`` apart lie in one cell of
a grid over ``max_bits + 3`` groups of segments when all but ``max_bits`` groups are
held to distance 0. A join on the cells proposes pairs, which are then compared bit by
bit. More groups make smaller cells, for larger corpora, at the price of more cells.

Documents with one fingerprint are one node, so groups of exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.graph import connected_components
from vitalake.llm.tables import ROW, documents, fields, numbered, stored, whole_text

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
EVEN_BITS = 0x5555555555555555
HASHED_AT_ONCE = 1 << 16


def text_fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z count as a-z. Shingles count as often as they occur; a text with fewer words has
    one shingle of all of them, a text without words the fingerprint 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(parts) - words + 1)].tolist()
    ends = (ends[words - 1 :] - 1).tolist() if len(parts) >= words else [len(joined)]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + HASHED_AT_ONCE], ends[i : i + HASHED_AT_ONCE])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(column: str = "text", words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return fingerprints(whole_text(column))


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, packed in place."""
    even = F.lit(EVEN_BITS)
    low, high = bits.bitwiseAND(even), F.shiftrightunsigned(bits, 1).bitwiseAND(even)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))  # their sum, without a carry into the sign


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of the ``node`` of distinct fingerprints (``node, bits``) that
    differ in at most ``max_bits`` bits, each pair once."""
    groups = max_bits + 3
    edges = [round(32 * i / groups) * 2 for i in range(groups + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    counts = F.col("counts")
    cells = F.array(*[
        F.struct(F.lit(max(held)).alias("last"), F.xxhash64(F.lit(i), *[counts.bitwiseAND(F.lit(masks[g])) for g in held]).alias("cell"))
        for i, held in enumerate(combinations(range(groups), groups - max_bits))
    ])
    placed = fingerprints.withColumn("counts", segment_counts(F.col("bits"))).select("node", "bits", "counts", F.explode(cells).alias("at")).select("node", "bits", "counts", "at.*")
    x, y = placed.alias("x"), placed.alias("y")
    changed = F.col("x.counts").bitwiseXOR(F.col("y.counts"))
    # a pair may share several cells; only the one of its first equal groups proposes it
    equal_so_far = sum((changed.bitwiseAND(F.lit(m)).eqNullSafe(F.lit(0)) & (F.lit(g) <= F.col("x.last"))).cast("int") for g, m in enumerate(masks))
    near = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits
    same_cell = (F.col("x.cell") == F.col("y.cell")) & (F.col("x.last") == F.col("y.last"))
    # A fingerprint has a row in each of many cells, which the size of the stored table does
    # not show: both sides are shuffled, never collected for a broadcast.
    return x.join(y.hint("merge"), same_cell & (F.col("x.bits") < F.col("y.bits")) & near & (equal_so_far == groups - max_bits)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    )


def find_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without words
    link like any other. Null texts count as empty. An empty table gives an empty result.
    """
    return grouped_rows(docs.select("doc_id", "text").withColumn(ROW, F.monotonically_increasing_id()), words, max_bits).drop(ROW, "first_row")


def grouped_rows(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The result of ``find_near_copies`` with the number ``ROW`` that each document has
    and that of its group's first document, ``first_row``."""
    printed = stored(docs.select(ROW, "doc_id", fingerprint(words=words).alias("bits")), "fingerprints")
    nodes = stored(printed.groupBy("bits").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("node")), "distinct-fingerprints")
    found = connected_components(close_fingerprints(nodes, max_bits), "near-copies")
    named = nodes.join(found.hint("merge"), "node", "left").select("bits", F.coalesce("component", "node").alias("first"))
    bits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return printed.join(named.hint("merge"), "bits").select(
        ROW, "doc_id", bits.alias("fingerprint"), F.col("first.doc_id").alias("component_id"), F.col(f"first.{ROW}").alias("first_row")
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    rows = numbered(docs)
    kept = grouped_rows(fields(rows, "doc_id", "text"), words, max_bits).where(F.col(ROW) == F.col("first_row")).select(ROW)
    return documents(rows.join(kept, ROW, "left_semi"))
