"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are whole numbers, so a dimension has few distinct ones. For each dimension
the squared differences of its distinct values to all entries are tabulated once. The
distances of a part are then looked up by value and added, without a multiplication for
each vector.

Codebooks are fitted in rounds over all vectors: tasks add up the parts that fall to an
entry, and Spark adds up the tasks' sums. Everything is in whole numbers, so the result
does not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 14  # up to here squared distances of 8000 components fit 64 bits
ROWS_AT_ONCE = 2048

# for each length of vectors, the entries of each part
Codebooks = dict[int, list[np.ndarray]]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of all components; null for vectors that take no part."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("int")))


def part_edges(length: int, parts: int = PARTS) -> list[tuple[int, int]]:
    edges = [length * i // parts for i in range(parts + 1)]
    return list(zip(edges, edges[1:]))


def part_distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``values`` to each entry."""
    sums = np.zeros((len(values), len(entries)), np.int64)
    for column, entry in zip(values.T, entries.T):
        distinct, code = np.unique(column, return_inverse=True)
        table = (distinct[:, None] - entry[None, :]) ** 2
        sums += table[code]
    return sums


def nearest_entries(vectors: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest entry of every part, the first of equally near ones,
    and the sum of the squared distances."""
    codes, errors = np.zeros((len(vectors), len(books)), np.int64), np.zeros(len(vectors), np.int64)
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        for part, ((a, b), entries) in enumerate(zip(part_edges(vectors.shape[1], len(books)), books)):
            distances = part_distances(vectors[rows, a:b], entries)
            codes[rows, part] = distances.argmin(axis=1)
            errors[rows] += distances.min(axis=1)
    return codes, errors


def by_length(numbers: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vectors with the places of its rows and the vectors themselves."""
    lengths = numbers.map(len).to_numpy()
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield length, places, np.array(numbers.iloc[places].tolist(), np.int64).reshape(len(places), length)


def first_codebooks(coded: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids, for each length of vectors."""
    place = F.row_number().over(Window.partitionBy(F.size("numbers")).orderBy(F.col("vec_id").asc_nulls_last(), "numbers"))
    first = coded.select("numbers", place.alias("place")).where(F.col("place") <= entries).orderBy("place").toPandas()
    return {length: [vectors[:, a:b] for a, b in part_edges(length, parts)] for length, _, vectors in by_length(first["numbers"])}


def refitted(coded: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it. An entry
    that no part is nearest to stays."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {length: [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in parts] for length, parts in books.items()}
        for batch in batches:
            for length, _, vectors in by_length(batch["numbers"]):
                codes, _ = nearest_entries(vectors, books[length])
                for part, (a, b) in enumerate(part_edges(length, len(books[length]))):
                    np.add.at(sums[length][part], codes[:, part], np.column_stack([np.ones(len(vectors), np.int64), vectors[:, a:b]]))
        rows = [(length, part, i, row) for length, parts in sums.items() for part, s in enumerate(parts) for i, row in enumerate(s) if row[0]]
        yield pd.DataFrame(rows, columns=["length", "part", "entry", "sums"])

    widest = max(b.shape[1] for parts in books.values() for b in parts)
    sums = (
        coded.select("numbers").mapInPandas(add_up, "length int, part int, entry int, sums array<long>")
        .groupBy("length", "part", "entry").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(widest + 1)])
    )
    fitted = {length: [b.copy() for b in parts] for length, parts in books.items()}
    for length, part, entry, n, *row in sums.collect():
        book = fitted[length][part]
        book[entry] = [s // n for s in row[: book.shape[1]]]
    return fitted


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components in decimal digits, by length, part, entry and position."""
    numbers = [str(x) for length in sorted(books) for entries in books[length] for x in entries.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of each vector.

    ``vectors`` has ``vec_id, embedding, label``. ``code`` names the nearest entry of each
    part by two hexadecimal digits, ``error`` is the squared distance to them and
    ``label_error`` the sum of errors of all vectors with the same label, null ones together.

    Vectors that are null or hold a component that is null, not finite or ``LARGEST`` or more
    are left out. Vectors of different lengths have codebooks of their own; a part takes
    its share of the components, rounded down. Repeated rows each count and stay. With fewer
    rows than ``entries`` the codebooks are shorter. An empty table gives an empty result.
    """
    coded = stored(vectors.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("numbers")).where("numbers is not null"), "whole-numbers")
    books = first_codebooks(coded, parts, entries)
    for _ in range(rounds if books else 0):
        books = refitted(coded, books)

    @F.pandas_udf("code string, error long")
    def assign(numbers: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"code": "", "error": np.zeros(len(numbers), np.int64)})
        for length, places, rows in by_length(numbers):
            codes, found.loc[places, "error"] = nearest_entries(rows, books[length])
            found.loc[places, "code"] = [bytes(c).hex() for c in codes.astype(np.uint8)]
        return found

    found = stored(coded.select("vec_id", "label", assign("numbers").alias("found")).select("vec_id", "label", "found.*"), "vector-codes")
    errors = found.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return found.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
