"""Phrases, vector codes and near copies of vectors against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalake.llm import phrases, tables, vector_codes, vector_copies


def plain_phrases(docs: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    words: Counter = Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if part in often and 100 * a >= 50 * often[part]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts with one very common word, odd white space and odd languages."""
    rng = random.Random(8)
    vocabulary = ["The", "the", "ÉTÉ", "été", "x\x1cy", *("".join(rng.choices("abcdé", k=3)) for _ in range(40))]
    weights = [40, 40] + [3] * 10 + [1] * (len(vocabulary) - 12)
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!?", "\x0b"]
    text = lambda n: "".join(w + rng.choice(marks) for w in rng.choices(vocabulary, weights, k=n))
    made = [(rng.choice(["en", "en", "en", "de", None, "und"]), text(rng.randint(0, 120))) for _ in range(150)]
    return made + [("en", text(6000)), ("en", None), (None, ""), ("fr", " \t"), ("en", "a.b"), ("en", "new york city " * 30), ("en", "new york " * 5)] + made[:5]


def find_phrases(spark, texts, **options) -> set[tuple]:
    tables.let_workers_import(spark)
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, n long, phrase string").repartition(4)
    return {tuple(r) for r in phrases.find_phrases(docs, **options).collect()}


def test_phrases(spark, texts):
    expected = plain_phrases(texts, 10, 40)
    assert len(expected) > 60 and find_phrases(spark, texts, top=40) == expected


def test_stripes_in_slices_add_up(texts):
    """Many small buckets, short blocks of words and a sliced common word change no count."""
    import pandas as pd

    docs = [(lang or "und", text or "") for lang, text in texts]
    shares = {("en", b"the"): 0.5}
    batch = pd.DataFrame([(lang, text.encode()) for lang, text in docs], columns=["lang", "text"])
    whole, phrases.WORDS_AT_ONCE = phrases.WORDS_AT_ONCE, 500
    try:
        dealt = pd.concat(phrases.deal_stripes(7, shares)(iter([batch])))
    finally:
        phrases.WORDS_AT_ONCE = whole
    assert dealt["bucket"].nunique() == 7
    merged = pd.concat([phrases.merge_stripes(7, shares, 10)(key, rows) for key, rows in dealt.groupby(["lang", "bucket"])])
    sums = merged.groupby(["lang", "phrase"])["n"].sum()
    expected: Counter = Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            expected[lang, b""] += len(found)
            for size in (1, 2, 3):
                expected.update((lang, " ".join(found[i : i + size]).encode()) for i in range(len(found) - size + 1))
    often = {k: n for k, n in expected.items() if n >= 10 or (not k[1] and n)}
    assert {k: n for k, n in sums.items() if n >= 10 or (not k[1] and n)} == often


def plain_codes(rows: list[tuple], entries: int) -> dict[int, tuple]:
    """``rows`` of ``vec_id, whole numbers, label``."""
    vectors = np.array([v for _, v, _ in rows], object)
    width = vectors.shape[1] // 4
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    codes, errors, numbers = [""] * len(rows), [0] * len(rows), []
    for part in range(4):
        values = vectors[:, part * width : (part + 1) * width]
        book = [list(values[i]) for i in first]
        near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))
        for _ in range(4):
            groups = defaultdict(list)
            for v in values:
                groups[near(v)[1]].append(v)
            for i, members in groups.items():
                book[i] = [sum(column) // len(members) for column in zip(*members)]
        for i, v in enumerate(values):
            distance, code = near(v)
            codes[i] += f"{code:02x}"
            errors[i] += distance
        numbers += [str(x) for e in book for x in e]
    sums: Counter = Counter()
    for (_, _, label), e in zip(rows, errors):
        sums[label] += e
    digest = hashlib.sha256(",".join(numbers).encode()).hexdigest()
    return {i: (c, e, sums[label], digest) for (i, _, label), c, e in zip(rows, codes, errors)}


def test_vector_codes(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(0, 0.4, (90, 8))]
    vectors += vectors[:4] + [[0.0] * 8, [-0.5] * 8] + [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i * 7 % 101, v, None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string").repartition(4)
    kept = [(i, np.floor(1024 * np.array(v)).astype(int).tolist(), label) for i, v, label in rows[:96]]
    found = vector_codes.compress_vectors(df, entries=16)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_codes(kept, 16)


def test_vector_codes_of_few_and_short_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25, -1.0], 1), (2, [0.5], 1), (None, [], None)], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_codes.compress_vectors(df).collect()}
    assert len(found) == 3 and all(r["code"] == "00000000" and r["error"] == 0 for r in found.values())
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0


def plain_copies(rows: list[tuple], least: float) -> dict[int, tuple]:
    fits = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and fits(v)}
    label_of = {i: label for i, _, label in rows}
    links = {i: [j for j in unit if j != i and label_of[i] == label_of[j] and unit[i] @ unit[j] >= least] if i in unit else [] for i in label_of}
    out = {}
    for i in label_of:
        seen, open_ids = {i}, [i]
        while open_ids:
            new = set(links[open_ids.pop()]) - seen
            seen |= new
            open_ids += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("block_vectors", [4096, 40])
def test_vector_copies(spark, block_vectors):
    """Small blocks spread the vectors over many cells, which must find the same links."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[rng.integers(12)] + rng.normal(0, 0.25, 6)).tolist() for _ in range(260)] + [[1.0] * 6] * 30
    vectors += [[2.0] * 6, None, [0.0] * 6, [float("nan")] * 6, [None] * 6]
    rows = [(i * 11 % 997, v, None if i % 17 == 0 else int(i % 9 == 0)) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, node int").repartition(4)
    found = vector_copies.find_vector_copies(df, block_vectors=block_vectors)
    assert {r["vec_id"]: tuple(r[1:]) for r in found.collect()} == plain_copies(rows, 0.93)


def test_vector_copies_of_an_empty_table(spark):
    assert vector_copies.find_vector_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
