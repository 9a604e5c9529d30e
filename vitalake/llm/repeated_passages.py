"""Removing passages that documents repeat from earlier ones.

A window of ``WINDOW`` words is repeated if its words also start somewhere earlier.
Comparing every window of a corpus would move a hash for each of its words. Instead,
short anchors are hashed only at the positions of a difference cover: residues of which
some pair has any given difference modulo the period. Two equal windows therefore share
an anchor at the same place within them, wherever they start. Anchors that occur once
rule out most of the corpus; around the others the whole windows are hashed and their
first occurrence is found.

Documents are dealt into chunks by ``doc_id``. A chunk sends each hash once, packed in
byte strings by range of the hash, so neither a passage in a third of all documents nor
a long document fills one task. Set ``spark.sql.shuffle.partitions`` so that the texts
of one partition fit into a task's memory, as for any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import whole_text

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one between two of these
ANCHOR = WINDOW - PERIOD + 1
BASE = 0x9E3779B97F4A7C15
NO_ID = -(1 << 63)
CACHED_WORDS = 500_000

_hashes: dict[bytes, int] = {}


class Chunk:
    """The words of some documents in order of ``doc_id``, one after another."""

    def __init__(self, docs: pd.DataFrame):
        docs = docs.sort_values("doc_id", kind="stable")
        self.ids = docs["doc_id"].to_numpy(np.int64)
        self.words = [t.encode("utf-8", "surrogatepass").split() for t in docs["text"]]
        self.lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        if len(_hashes) > CACHED_WORDS:
            _hashes.clear()
        for words in self.words:
            for w in set(words).difference(_hashes):
                _hashes[w] = xxhash.xxh64_intdigest(w)
        self.hashes = np.fromiter((h for words in self.words for h in map(_hashes.__getitem__, words)), np.uint64, int(self.lengths.sum()))
        self.doc = np.repeat(np.arange(len(self.words)), self.lengths)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.place

    def sequences(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` words from each position."""
        total = np.zeros(len(at), np.uint64)
        for k in range(length):
            total = total * np.uint64(BASE) + self.hashes[at + k]
        return total ^ (total >> np.uint64(29))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        long_enough = np.repeat(self.lengths >= WINDOW, self.lengths)
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= ANCHOR) & long_enough)
        return at, self.sequences(at, ANCHOR)

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows around anchors that occur again, here or,
        as ``shared`` tells, in other chunks."""
        at, anchors = self.anchors()
        _, which, count = np.unique(anchors, return_inverse=True, return_counts=True)
        marked = np.zeros(len(self.hashes) + PERIOD + 1, np.int64)
        marked[at[(count[which] > 1) | np.isin(anchors, shared)] + 1] = 1
        marked = np.cumsum(marked)
        n = len(self.hashes)
        starts = np.flatnonzero((marked[PERIOD : n + PERIOD] > marked[:n]) & (self.left >= WINDOW))
        return starts, self.sequences(starts, WINDOW)


def packed(hashes: np.ndarray, blocks: int, chunk: int, **more: np.ndarray) -> pd.DataFrame:
    """Rows ``block, chunk, hashes, ...`` of byte strings, by range of the hash."""
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    names, firsts = np.unique(block[order], return_index=True)
    rows = {"block": names, "chunk": chunk}
    for name, values in {"hashes": hashes, **more}.items():
        rows[name] = [part.tobytes() for part in np.split(values[order], firsts[1:])] if len(names) else []
    return pd.DataFrame(rows)


def unpacked(column: pd.Series, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def answers(chunk: np.ndarray, hashes: np.ndarray, kind: str) -> pd.DataFrame:
    """Rows ``chunk, kind, hashes`` from one entry for each hash and chunk."""
    order = np.argsort(chunk, kind="stable")
    names, firsts = np.unique(chunk[order], return_index=True)
    parts = [part.tobytes() for part in np.split(hashes[order], firsts[1:])] if len(names) else []
    return pd.DataFrame({"chunk": names, "kind": kind, "hashes": parts})


def send_anchors(blocks: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def send(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        return packed(np.unique(Chunk(docs).anchors()[1]), blocks, key[0])

    return send


def find_shared(sent: pd.DataFrame) -> pd.DataFrame:
    """Tell chunks which of their anchors others have too."""
    hashes = unpacked(sent["hashes"])
    chunk = np.repeat(sent["chunk"].to_numpy(), sent["hashes"].map(len) // 8)
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count[which] > 1
    return answers(chunk[again], hashes[again], "shared")


def send_windows(blocks: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def send(key: tuple, docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(docs)
        at, windows = chunk.windows(unpacked(known["hashes"]))
        hashes, first = np.unique(windows, return_index=True)
        at = at[first]
        return packed(hashes, blocks, key[0], ids=chunk.ids[chunk.doc[at]], places=chunk.place[at])

    return send


def find_first(sent: pd.DataFrame) -> pd.DataFrame:
    """Tell chunks which of their windows start nowhere earlier."""
    hashes = unpacked(sent["hashes"])
    chunk = np.repeat(sent["chunk"].to_numpy(), sent["hashes"].map(len) // 8)
    order = np.lexsort([unpacked(sent["places"], np.int64), unpacked(sent["ids"], np.int64), hashes])
    first = order[np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))]
    return answers(chunk[first], hashes[first], "first")


def keep_unrepeated(key: tuple, docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """``doc_id, n_words, n_removed, kept`` of a chunk's documents."""
    chunk = Chunk(docs)
    at, windows = chunk.windows(unpacked(known["hashes"][known["kind"] == "shared"]))
    hashes, first = np.unique(windows, return_index=True)
    repeated = np.ones(len(at), bool)
    repeated[first[np.isin(hashes, unpacked(known["hashes"][known["kind"] == "first"]))]] = False
    edges = np.bincount(at[repeated], minlength=len(chunk.hashes) + WINDOW) - np.bincount(at[repeated] + WINDOW, minlength=len(chunk.hashes) + WINDOW)
    removed = np.cumsum(edges)[: len(chunk.hashes)] > 0
    texts, counts = [], []
    for words, start in zip(chunk.words, chunk.starts):
        gone = removed[start : start + len(words)]
        counts.append(int(gone.sum()))
        texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if counts[-1] else words))
    return pd.DataFrame({"doc_id": chunk.ids, "n_words": chunk.lengths, "n_removed": counts, "kept": texts})


def with_digest(find: Callable) -> Callable:
    """Hash the kept text where it is made, instead of passing it on."""

    def digests(key: tuple, docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = find(key, docs, known)
        return found.assign(kept=[hashlib.sha256(t).hexdigest() for t in found["kept"]])

    return digests


def drop_repeated_passages(docs: DataFrame, digest_only: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept``.

    Every word inside a window that also starts earlier is removed: in a document with a
    smaller ``doc_id`` or further up in the same one. Windows are those of the input,
    also where parts of them are removed. ``kept`` holds the words that stay, joined by
    one space, or their SHA-256 with ``digest_only``. Null texts have no words; rows
    that repeat a ``doc_id`` follow each other as one document's copies would, and a
    null ``doc_id`` comes first. Documents shorter than a window stay whole.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks, blocks = 3 * parts, max(1, parts // 2)  # many chunks a part even out
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    dealt = docs.select(ids.alias("doc_id"), whole_text().alias("text")).withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    by_chunk = dealt.groupBy("chunk")
    reply = "chunk long, kind string, hashes binary"
    anchors = by_chunk.applyInPandas(send_anchors(blocks), "block long, chunk long, hashes binary")
    shared = anchors.groupBy("block").applyInPandas(find_shared, reply)
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInPandas(
        send_windows(blocks), "block long, chunk long, hashes binary, ids binary, places binary"
    )
    first = windows.groupBy("block").applyInPandas(find_first, reply)
    known = shared.unionByName(first).groupBy("chunk")
    kept = by_chunk.cogroup(known).applyInPandas(
        with_digest(keep_unrepeated) if digest_only else keep_unrepeated,
        f"doc_id long, n_words long, n_removed long, kept {'string' if digest_only else 'binary'}",
    )
    text = F.col("kept") if digest_only else F.decode("kept", "UTF-8")
    return kept.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", text.alias("kept"))
