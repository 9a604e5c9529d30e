"""Packing documents into training sequences of a fixed number of tokens.

Best fit, done in bulk: documents are range-sorted by their number of tokens, so that
documents of one size are a run of ranks. Runs of documents, longest first, look up
their successor among the gaps: the smallest room left in any open sequence that still
holds them. Where a run asks for more places than the gap run has, ranks decide who
gets them and the rest look up the next gap; the gaps shrink, and the sweep goes on
until every run is placed. Sizes and rooms lie between 1 and the capacity, so the sweep
works on a number of runs that the capacity bounds, however many documents there are.
Documents themselves only learn their rank and join the run that covers it.
"""

from __future__ import annotations

import base64
import bisect
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import stored, whole_text

CAPACITY = 2048
VOCABULARY = "byte_bpe_50k"
END_OF_TEXT_ID = 0
# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, with a cache of words.

    The vocabulary never merges across a space that stands before a visible character,
    so a text may be cut there and each part be encoded on its own, once. The strings of
    the vocabulary's added tokens, such as ``<|endoftext|>``, are one id wherever they stand.
    """

    def __init__(self, vocabulary_file: str):
        import tiktoken

        with open(f"{vocabulary_file}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        with open(f"{vocabulary_file}.json", encoding="utf-8") as f:
            self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in json.load(f)["added_tokens"]}
        self._at_added = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self._added, key=len, reverse=True)) or r"(?!)")
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._cut = re.compile(r" (?=\S)")
        self._wide_space = re.compile(r" (?:\s|$)")
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not self._at_added.search(text):
            return self._encode_plain(text)
        parts = filter(None, self._at_added.split(text))
        return b"".join(self._added.get(p) or self._encode_plain(p) for p in parts)

    def _encode_plain(self, text: str) -> bytes:
        parts = self._cut.split(text) if self._wide_space.search(text) else text.split(" ")
        first, rest = parts[0], parts[1:]
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(rest).difference(known):
            known[word] = array("I", self._encode(" " + word)).tobytes()
        return array("I", self._encode(first)).tobytes() + b"".join(map(known.__getitem__, rest))


def encoder(tokenizer_dir: str, vocabulary: str = VOCABULARY) -> WordEncoder:
    """One encoder for each Python process and vocabulary."""
    path = os.path.join(tokenizer_dir, vocabulary)
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, each followed by the end-of-text id, into pieces of at most
    ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    Only longer documents are cut; their first piece takes the remainder, all others
    are full. A null or empty text is the end-of-text id alone.
    """
    end = array("I", [END_OF_TEXT_ID]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                total = len(ids) // 4
                edge = total % capacity or capacity
                start = piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, edge - start, zlib.crc32(ids[4 * start : 4 * edge])))
                    start, edge, piece = edge, edge + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[size]`` documents of each size by best fit, longest first.

    Returns runs ``(size, first_rank, last_rank, first_sequence, per_sequence, offset)``:
    the documents of that size and those ranks fill consecutive sequences from
    ``first_sequence``, ``per_sequence`` in each, from ``offset`` on.
    """
    rooms: list[int] = []  # distinct rooms with open sequences, ascending
    gaps: dict[int, list[tuple[int, int]]] = {}  # room: runs (first sequence, number)
    runs, opened = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                bisect.insort(rooms, room)
                gaps[room] = []
            gaps[room].append((first, number))

    for size in sorted(counts, reverse=True):
        rank, last = 0, counts[size]
        while rank < last:
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, number = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room]
                    del rooms[at]
            else:
                room, first = capacity, opened
                number = -(-(last - rank) // (capacity // size))
                opened += number
            # a sequence that has taken one document of this size is now the tightest for the next
            each = min(room // size, last - rank)
            used = min(number, (last - rank) // each)
            runs.append((size, rank, rank + used * each - 1, first, each, capacity - room))
            rank += used * each
            leave(room - each * size, first, used)
            leave(room, first + used, number - used)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. Pieces of one length take their
    places in order of ``doc_id`` and ``piece``; repeated rows each get a place. An
    empty table stays empty. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    order = ["length", "doc_id", "piece"]
    ranked = stored(
        kept.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "pieces-by-length",
    )
    # Sorted by length, a part shares at most its first and last length with others:
    # there are at most as many rows here as parts and lengths together.
    held = ranked.groupBy("length", "_part").agg(F.count("*").alias("n"), F.min("_row").alias("first")).orderBy("length", "_part").collect()
    counts: dict[int, int] = {}
    starts = []
    for r in held:
        before = counts.get(r["length"], 0)
        starts.append((r["length"], r["_part"], r["first"] - before))
        counts[r["length"]] = before + r["n"]
    runs = best_fit_runs(counts, capacity)
    starts_df = spark.createDataFrame(starts, "length long, _part int, _zero long")
    runs_df = spark.createDataFrame(runs, "length long, _from long, _to long, _first long, _each long, _offset long")
    rank = F.col("_row") - F.col("_zero")
    place = F.col("_rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(starts_df), ["length", "_part"])
        .withColumn("_rank", rank)
        .join(F.broadcast(runs_df), "length")
        .where(F.col("_rank").between(F.col("_from"), F.col("_to")))
        .select(
            *kept.columns,
            (F.col("_first") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + place % F.col("_each") * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize the documents and pack them into sequences of ``capacity`` tokens."""
    return pack(stored(token_pieces(docs, tokenizer_dir, capacity), "pieces"), capacity)
