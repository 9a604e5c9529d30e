"""Phrases whose words stand together more often than apart, by merged stripes.

Every task keeps a stripe for each word it meets: a counter of what follows it, up to
two more words or the end of the piece of text. Stripes of one word are added up element
by element. A merged stripe then holds all there is to know about its word: the sums over
it are the counts of the word and of its pairs, its elements the counts of longer phrases,
and their maxima tell which shorter phrases only occur as part of a longer one.

Stripes meet in buckets whose number follows the size of the corpus. What follows a very
common word is dealt into as many slices as the word would fill buckets, so that no bucket
has to hold it alone. A sample of the texts tells which words are common; it only spreads
the work and has no influence on counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import stored, whole_text

MIN_COUNT = 10
TOP = 2000
SUBSUMED_PERCENT = 50
NO_LANGUAGE = "und"
END = b"\xff"  # ends a piece of text; no UTF-8 text has this byte
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")
WORDS_AT_ONCE = 1 << 19
BYTES_AT_ONCE = 1 << 21
BUCKET_WORDS = 1 << 20
SAMPLED_TEXTS = 2000
LEAST_SHARE = 1e-4  # of all words, from which on a word counts as common
SCALE = 1_000_000


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length, with ``END`` after each piece."""
    text = text.lower().translate(MARKS).replace(END, b" " + END + b" ") + b" " + END
    at = 0
    while at < len(text):
        cut = text.find(b" ", at + BYTES_AT_ONCE)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut].split()
        at = cut


def count_stripes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, ``END`` first, and the rows ``first, second, third, n`` of all
    windows that start before the last two words. Code 0 stands for nothing after an end."""
    codes, distinct = pd.factorize(np.array([END, *words], object))
    first, second, third = codes[1:-2].astype(np.int64), codes[2:-1].astype(np.int64), codes[3:].astype(np.int64)
    third = np.where(second == 0, 0, third)
    size = len(distinct)
    pairs, at = np.unique((first * size + second)[first > 0], return_inverse=True)
    keys, n = np.unique(at * size + third[first > 0], return_counts=True)
    pairs = pairs[keys // size]
    return distinct, np.stack([pairs // size, pairs % size, keys % size, n], axis=1)


def deal_stripes(buckets: int, shares: dict[tuple[str, bytes], float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows ``lang, bucket, words, stripes`` from batches of ``lang, text``. ``stripes`` are
    flat rows of four numbers, words by their place in ``words`` (one text) from 1 on."""

    def rows(lang: str, words: list[bytes]) -> pd.DataFrame:
        distinct, stripes = count_stripes(words)
        digest = np.array([zlib.crc32(w) for w in distinct], np.int64)
        slices = np.array([slices_of(buckets, shares.get((lang, w), 0.0)) for w in distinct], np.int64)
        part = (digest[stripes[:, 1]] * 31 + digest[stripes[:, 2]]) % slices[stripes[:, 0]]
        bucket = (digest[stripes[:, 0]] + part) % buckets
        order = np.argsort(bucket, kind="stable")
        stripes, bucket = stripes[order], bucket[order]
        found, starts = np.unique(bucket, return_index=True)
        out = []
        for b, rows in zip(found.tolist(), np.split(stripes, starts[1:])):
            used, places = np.unique(rows[:, :3], return_inverse=True)
            if used[0]:
                used, places = np.concatenate([[0], used]), places + 1
            coded = np.column_stack([places.reshape(-1, 3), rows[:, 3]]).astype(np.int32)
            out.append((lang, b, b" ".join(distinct[used[1:]]), coded.ravel()))
        return pd.DataFrame(out, columns=["lang", "bucket", "words", "stripes"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        streams: dict[str, list[bytes]] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                stream = streams.setdefault(lang, [])
                for words in words_and_ends(text):
                    stream += words
                    waiting += len(words)
                    if waiting >= WORDS_AT_ONCE:
                        longest = max(streams, key=lambda k: len(streams[k]))
                        yield rows(longest, streams[longest])
                        waiting -= len(streams[longest]) - 2
                        streams[longest][:-2] = []
        for lang, stream in streams.items():
            yield rows(lang, [*stream, END, END])

    return deal


def slices_of(buckets: int, share: float) -> int:
    """How many slices a word with this share of all words is dealt into."""
    return math.ceil(2 * buckets * max(share, LEAST_SHARE))


def merge_stripes(buckets: int, shares: dict[tuple[str, bytes], float], min_count: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Add up the stripes of a bucket: ``lang, phrase, n, longer`` with the count of a
    phrase and the greatest one of a phrase with a word more. Counts of sliced words and
    their pairs are parts of a sum. The empty phrase counts all words."""

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang = key[0]
        codes: dict[bytes, int] = {END: 0}
        stripes = np.empty((4, sum(map(len, rows["stripes"])) // 4), np.int32)
        end = 0
        for text, flat in zip(rows["words"], rows["stripes"]):
            places = np.array([0, *(codes.setdefault(w, len(codes)) for w in text.split(b" "))], np.int32)
            coded = np.asarray(flat).reshape(-1, 4).T
            start, end = end, end + coded.shape[1]
            stripes[:3, start:end], stripes[3, start:end] = places[coded[:3]], coded[3]
        first, second, third, n = stripes
        words, size = np.array(list(codes), object), len(codes)
        pairs, at = np.unique(first.astype(np.int64) * size + second, return_inverse=True)
        triples, place = np.unique(at * size + third, return_inverse=True)
        pair_n, triple_n = (np.bincount(i, n).astype(np.int64) for i in (at, place))
        first, second, pair_of, third = pairs // size, pairs % size, triples // size, triples % size
        often = (triple_n >= min_count) & (third > 0)
        pair_of, third, triple_n = pair_of[often], third[often], triple_n[often]
        longer = np.zeros(len(pairs), np.int64)
        np.maximum.at(longer, pair_of, triple_n)

        word_n = np.bincount(first, pair_n, size).astype(np.int64)
        seen = np.flatnonzero(word_n)
        sliced = np.zeros(size, bool)
        sliced[seen] = [slices_of(buckets, shares.get((lang, w), 0.0)) > 1 for w in words[seen]]
        kept_words = seen[sliced[seen] | (word_n[seen] >= min_count)]
        kept_pairs = np.flatnonzero((second > 0) & (sliced[first] | (pair_n >= min_count)))
        a, b, c = words[first[pair_of]], words[second[pair_of]], words[third]
        none = np.zeros(len(c), np.int64)
        return pd.DataFrame({
            "phrase": np.concatenate([
                np.array([b""], object), words[kept_words], words[first[kept_pairs]] + b" " + words[second[kept_pairs]], a + b" " + b + b" " + c, b + b" " + c,
            ]),
            "n": np.concatenate([[n.sum()], word_n[kept_words], pair_n[kept_pairs], triple_n, none]),
            "longer": np.concatenate([[0], np.zeros(len(kept_words), np.int64), longer[kept_pairs], none, triple_n]),
        }).assign(lang=lang)

    return merge


def common_words(texts: DataFrame, total: int) -> tuple[float, dict[tuple[str, bytes], float]]:
    """About how many words ``texts`` has, and the share of each common word of a language,
    from a sample."""
    share = min(1.0, SAMPLED_TEXTS / max(total, 1))
    words = texts.sample(share, seed=1).select("lang", F.explode(F.split(F.lower(F.col("text").cast("string")), r"[\s.,;:!?]+")).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    sampled = counts.agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("n") > LEAST_SHARE * sampled).collect()
    return sampled / share, {(r["lang"], r["word"].encode()): r["n"] / sampled for r in often}


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n, longer``: all phrases of one to three words that occur at least
    ``min_count`` times in a language, and how often the most frequent phrase occurs that
    has one word more (0 if under ``min_count``). The empty phrase counts all words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), whole_text().cast("binary").alias("text"))
    words, shares = common_words(texts, docs.count())
    buckets = max(1, math.ceil(words / BUCKET_WORDS))
    stripes = texts.mapInPandas(deal_stripes(buckets, shares), "lang string, bucket long, words binary, stripes array<int>")
    parts = stripes.groupBy("lang", "bucket").applyInPandas(merge_stripes(buckets, shares, min_count), "lang string, phrase binary, n long, longer long")
    sums = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"), F.max("longer").alias("longer"))
    return stored(sums.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``docs`` has ``lang`` and ``text``. ``a`` counts the phrase, ``l`` and ``r`` its two
    parts where it is cut so that they explain it best, and ``n`` all words of the language.
    ``score`` is a million times ``a * a / (l * r)``, rounded down: a million if neither part
    occurs without the other. Phrases of which ``subsumed_percent`` or more occur within
    one longer phrase are left out. Equal scores rank by ``a``, then by the phrase.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time.
    An empty table, or one without frequent phrases, gives an empty result.
    """
    counts = phrase_counts(docs, min_count)
    words = F.size(F.split("phrase", " "))
    candidates = (
        counts.where((words > 1) & (100 * F.col("longer") < subsumed_percent * F.col("n")))
        .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"))
        .withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("tail", F.expr("substring(phrase, char_length(head) + 2)"))
    )
    part = lambda column, count: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    cuts = (
        candidates.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
        .withColumn("over", F.lit(SCALE).cast("decimal(7,0)") * (exact("a") * exact("a")).cast("decimal(31,0)"))
        .withColumn("under", exact("l") * exact("r"))
        .withColumn("score", F.expr("over div under"))
    )
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the first ones of many parts of a language hold the first ones of all
    in_part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order))
    first = best.withColumn("rank", in_part).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
