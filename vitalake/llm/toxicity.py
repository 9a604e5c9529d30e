"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their beginnings, which inflected forms
of one insult share, hashed into a fixed number of buckets. The machine gives every
term a weight and every pair of terms the product of two learned vectors, so that an
insult next to the mention of a group can count for more than both on their own.

The machine is fitted on a random sample of about ``max_rows`` labels. Their number is
bounded, so the labels go to the documents and no text is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored, whole_text

BUCKETS = 1 << 20
PREFIXES = (4, 5)
MAX_TERMS = 2000
MIN_DOCS = 4
MIN_Z = 5.0
MAX_ROWS = 20_000
FACTORS = 8
EPOCHS = 40
THRESHOLD = 0.7
EDGES = ".,;:!?\"'()[]{}<>|*_-…«»„“”‘’¿¡"
CACHED_WORDS = 500_000


def word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a lower-case word and of its beginnings."""
    word = word.strip(EDGES)
    if not word:
        return ()
    starts = [f"{n}\0{word[:n]}" for n in PREFIXES if len(word) >= n]
    return tuple(zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in (word, *starts))


def document_terms(text: str, known: dict[str, tuple[int, ...]], terms=word_terms) -> list[int]:
    """Distinct terms of a whole text. ``known`` caches words between calls."""
    if len(known) > CACHED_WORDS:
        known.clear()
    words = set(text.lower().split())
    for w in words.difference(known):
        known[w] = terms(w)
    return sorted(set().union(*map(known.__getitem__, words)))


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias``, one weight and one vector for each selected term, by bucket."""

    places: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def selected(self, word: str) -> tuple[int, ...]:
        return tuple(self.places[t] for t in word_terms(word) if t in self.places)

    def score(self, terms: list[int]) -> float:
        v = self.factors[terms]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[terms].sum() + pairs, -40, 40))))


def fit_machine(rows: list[list[int]], labels: np.ndarray, buckets: list[int], epochs: int = EPOCHS, seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss. ``rows`` hold places in ``buckets``."""
    rng = np.random.default_rng(seed)
    k, n = len(buckets), len(rows)
    rate = float(np.clip(labels.mean() if n else 0.0, 1e-3, 1 - 1e-3))
    bias, w, v = float(np.log(rate / (1 - rate))), np.zeros(k), rng.normal(0, 0.05, (k, FACTORS))
    seen_b, seen_w, seen_v = 1e-6, np.full(k, 1e-6), np.full((k, FACTORS), 1e-6)
    for _ in range(epochs if k and 0 < labels.sum() < n else 0):
        for part in np.array_split(rng.permutation(n), max(1, n // 128)):
            x = np.zeros((len(part), k))
            for i, r in enumerate(part):
                x[i, rows[r]] = 1
            s = x @ v
            z = bias + x @ w + 0.5 * (s**2 - x @ v**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -40, 40))) - labels[part]) / len(part)
            grad_w = x.T @ error + 1e-5 * w
            grad_v = x.T @ (error[:, None] * s) - (x.T @ error)[:, None] * v + 1e-4 * v
            grad_b = error.sum()
            seen_b, seen_w, seen_v = seen_b + grad_b**2, seen_w + grad_w**2, seen_v + grad_v**2
            bias -= 0.1 * grad_b / np.sqrt(seen_b)
            w -= 0.2 * grad_w / np.sqrt(seen_w)
            v -= 0.05 * grad_v / np.sqrt(seen_v)
    return FactorizationMachine({b: i for i, b in enumerate(buckets)}, bias, w, v)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """Learn from about ``max_rows`` random ``labels`` (``doc_id, toxic``) of documents.

    Equal texts count once, with the label of the smallest ``doc_id``, so that no text that
    was copied often decides which terms matter. Null labels and labels without a document
    are left out; of a document with several labels each counts. Without labels of both
    kinds the machine gives every document the share of toxic labels.
    """
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    share = int(1_000_000 * min(1.0, max_rows / max(1, known.count())))
    sample = known.where(F.pmod(F.xxhash64(F.lit(5), "_id"), F.lit(1_000_000)) < share)
    texts = docs.select("doc_id", whole_text().alias("text"))
    of_text = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).groupBy(F.xxhash64("text"))
    distinct = stored(of_text.agg(F.min(F.struct("_id", "toxic")).alias("first")).select("first.*"), "labels-of-distinct-texts")
    labelled = texts.join(F.broadcast(distinct), F.col("doc_id") == F.col("_id")).select("text", "toxic")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found = [document_terms(t, cache) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": found})

    counts = (
        labelled.mapInPandas(terms, "toxic int, terms array<int>")
        .select("toxic", F.explode(F.concat("terms", F.array(F.lit(-1)))).alias("term"))  # -1 counts the documents
        .groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    )
    total = counts.where("term = -1").first()
    n, hits = (total["n"], total["hits"]) if total else (0, 0)
    if not 0 < hits < n:
        return fit_machine([[]] * n, np.full(n, hits / max(n, 1)), [])
    rate = hits / n
    z = F.abs(F.col("hits") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
    strong = counts.where((F.col("term") >= 0) & (F.col("n") >= MIN_DOCS)).select("term", z.alias("z")).where(F.col("z") >= MIN_Z)
    buckets = [r["term"] for r in strong.orderBy(F.desc("z"), "term").limit(MAX_TERMS).collect()]
    machine = FactorizationMachine({b: i for i, b in enumerate(buckets)}, 0.0, np.zeros(0), np.zeros((0, 0)))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found = [document_terms(t, cache, machine.selected) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "places": found})

    known_places = labelled.mapInPandas(places, "toxic int, places array<int>").toPandas()
    order = np.lexsort([known_places["places"].map(lambda p: zlib.crc32(np.asarray(p, "<i4").tobytes())), known_places["toxic"]])
    rows = [list(known_places["places"].iloc[i]) for i in order]
    return fit_machine(rows, known_places["toxic"].to_numpy(float)[order], buckets)


def toxicity_score(machine: FactorizationMachine, column: str = "text") -> Column:
    """Score of the whole text from 0 to 1; an empty or null text has the base score."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            yield pd.Series([machine.score(document_terms(t, cache, machine.selected)) for t in texts], dtype=float)

    return score(whole_text(column))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    return docs.where(toxicity_score(train_toxicity(docs, labels)) < threshold)
