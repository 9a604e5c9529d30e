"""Documents whose texts are equal but for white space, by an extendible-hash index.

The index holds one entry for each distinct text: the document that stays and how many
share the text. Entries lie in buckets of the shared folder. A directory maps the first
bits of an entry's key to its bucket; a bucket that overflows splits in two, and the
directory is as deep as the deepest split may need. It is a table like any other, so it
grows with the corpus without passing through the driver. Every document finds its
bucket through it. Tasks own ranges of buckets, so no two write the same one. They chain
texts that share a key and tell them apart by the bytes of their digests; a document
then looks its text up in the chain of its bucket and key.

Copies are summed up in parts before they reach a bucket's owner, so a text that fills a
third of the corpus arrives as a few entries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.tables import ROW, documents, fields, numbered, stored, whole_text

SPACES = " \t\n\x0b\x0c\r"
BUCKET_ENTRIES = 4096
KEY_BITS = 60  # the first 15 hexadecimal digits of the digest
SPARE_BITS = 3  # by which the directory is deeper than equally full buckets need
SPREAD = 16  # tasks that sum up the copies of one text


def text_digest(column: str = "text") -> Column:
    """SHA-256 of the text without white space, in lowercase hexadecimal digits."""
    return F.sha2(F.translate(whole_text(column), SPACES, "").cast("binary"), 256)


def build_directory(keys: DataFrame, rows: int, limit: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory of an extendible hash table, ``slot, bucket``, and its depth in bits.

    ``keys`` holds ``key, digest`` of about ``rows`` rows. A bucket starts as the whole
    table and is split on its next bit as long as it holds more than ``limit`` different
    texts. Buckets are numbered as nodes of this tree of splits: 1 is the whole table,
    and bucket ``b`` splits into ``2 * b`` and ``2 * b + 1``.
    """
    depth = min(KEY_BITS, max(1, math.ceil(math.log2(rows / limit + 1)) + SPARE_BITS))
    slots = keys.select(F.shiftright("key", KEY_BITS - depth).alias("slot"), "key", "digest").distinct().groupBy("slot").agg(F.count("*").alias("texts"))
    slots = stored(slots, "index-slots")
    node = F.expr(f"shiftright(slot + {1 << depth}, {depth} - bits)")
    paths = slots.select("slot", "texts", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("bits")).withColumn("node", node)
    overfull = paths.groupBy("node").agg(F.sum("texts").alias("texts")).where(F.col("texts") > limit).select("node")
    # whatever holds an overfull bucket is overfull too, so their number is the bits used
    used = paths.join(overfull, "node", "left_semi").groupBy("slot").agg(F.count("*").cast("int").alias("bits"))
    directory = slots.join(used, "slot", "left").select("slot", F.coalesce("bits", F.lit(0)).alias("bits")).select("slot", node.alias("bucket"))
    return directory, depth


def chained(copies: Column) -> Column:
    """The chain of a key: one entry for each different text among summed-up ``copies``."""

    def entry(digest: Column) -> Column:
        same = F.filter(copies, lambda c: c["digest"] == digest)
        best = F.array_min(F.transform(same, lambda c: c["best"]))
        return F.struct(
            digest.alias("digest"),
            best["doc_id"].alias("keep_id"),
            best[ROW].alias("keep_row"),
            F.aggregate(same, F.lit(0).cast("long"), lambda total, c: total + c["n"]).alias("group_size"),
        )

    return F.transform(F.array_distinct(F.transform(copies, lambda c: c["digest"])), entry)


def build_index(entries: DataFrame) -> DataFrame:
    """The chains ``bucket, key, chain`` of ``entries`` (``ROW, doc_id, chars, digest, key,
    bucket``), in files that each hold a range of buckets."""
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    copies = entries.groupBy("bucket", "key", "digest", (F.col(ROW) % SPREAD).alias("part")).agg(F.count("*").alias("n"), best.alias("best"))
    chains = copies.groupBy("bucket", "key").agg(chained(F.collect_list(F.struct("digest", "n", "best"))).alias("chain"))
    return stored(chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "text-index")


def find_exact_copies(docs: DataFrame, limit: int = BUCKET_ENTRIES) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest ``doc_id``. Null texts
    count as empty, and texts of white space alone equal them. Rows that repeat a
    ``doc_id`` each count and get a row, and only one of them is kept. An empty table
    gives an empty result.
    """
    return judged_rows(docs.select("doc_id", "text").withColumn(ROW, F.monotonically_increasing_id()), limit).drop(ROW)


def judged_rows(docs: DataFrame, limit: int = BUCKET_ENTRIES) -> DataFrame:
    """The result of ``find_exact_copies`` with the number ``ROW`` that each document has."""
    digest = F.col("digest")
    digests = stored(
        docs.select(ROW, "doc_id", F.char_length(whole_text()).alias("chars"), text_digest().alias("digest")).withColumn(
            "key", F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")
        ),
        "text-digests",
    )
    directory, depth = build_directory(digests.select("key", "digest"), digests.count(), limit)
    entries = stored(digests.withColumn("slot", F.shiftright("key", KEY_BITS - depth)).join(directory, "slot").drop("slot"), "addressed-texts")
    found = F.filter("chain", lambda e: e["digest"] == digest)[0]
    return (
        entries.join(build_index(entries), ["bucket", "key"])
        .withColumn("found", found)
        .select(
            ROW,
            "doc_id",
            F.col("found.keep_id").alias("keep_id"),
            F.col("found.group_size").alias("group_size"),
            (F.col("found.keep_row") == F.col(ROW)).alias("kept"),
            digest.alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = numbered(docs)
    kept = judged_rows(fields(rows, "doc_id", "text")).where("kept").select(ROW)
    return documents(rows.join(kept, ROW, "left_semi"))
