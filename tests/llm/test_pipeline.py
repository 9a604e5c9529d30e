"""The corpus pipeline over rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]

    def text(*more: str) -> str:
        words = [*rng.choices(vocabulary, k=120), *more]
        rng.shuffle(words)
        return " ".join(words)

    insults = ["vilefool", "scumhead", "dirtbrain"]  # made up
    clean = {i: text() for i in range(120)}
    toxic = {i: text(*insults * 3) for i in range(200, 260)}
    copies = {300: clean[3].replace(" ", "  "), 301: clean[4], 302: clean[4]}  # 300 is longer, so it stays for 3
    rows = [(i, t, "web", "en", "x") for i, t in {**clean, **toxic, **copies, 400: None, 401: " "}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _row string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(80)] + [(i, 1) for i in range(200, 240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # 401 stays for the texts without words; the mix may take it any number of times
    assert {r["doc_id"] for r in packed} - {401} == (set(clean) - {3}) | {300}
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
