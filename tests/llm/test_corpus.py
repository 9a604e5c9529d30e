"""Corpus operations against plain-Python versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vitalake.llm import (
    exact_copies,
    extraction,
    mixing,
    neighbours,
    packing,
    personal_data,
    repeated_passages,
    simhash,
    tables,
    toxicity,
    url_rules,
)
from vitalake.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars int, kept int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, empty and null texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = words(45), words(300)
    made = [words(rng.randint(1, 90)) for _ in range(60)] + [f"{words(12)}\n{passage}\t{words(9)}" for _ in range(25)]
    made += [base] * 12 + [base.replace(" ", "  ", 4)] * 3 + [f"{base} {w}" for w in vocabulary[:15]]
    made += [words(5000), "", None, " \t", "one two", "One TWO", " ", passage + " " + passage]
    return [(i * 3 % 1009, t, None if i % 7 == 0 else "en", [None, "a", "hot", "hot", "hot"][i % 5], None, i) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    tables.let_workers_import(spark)
    return spark.createDataFrame(texts, DOCS).repartition(5)


def test_packing_is_gapless_and_tight(spark, texts, docs):
    rows = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], 256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.03 * total / 256 + 1
    assert {r["doc_id"] for r in rows} == {t[0] for t in texts}


def test_cached_encoder_equals_the_tokenizer(texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["  a  b", "a \n b", "x  y", "it's 'll ", " ", "\n\n a", "a\x1c b", "3.5 €  ?!", "end  ", "x<|endoftext|>", "<|endoftext|>", "a  <|endoftext|> <|endoftext|><|endoftext|>  b c", "<|endoftext"]
    for text in odd + [t[1] or "" for t in texts]:
        ids = np.frombuffer(packing.encoder(folder).encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_exact_copies(texts, docs):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    expected = {}
    for same, members in groups.items():
        for _, doc_id in members:
            expected[doc_id] = (min(members)[1], len(members), hashlib.sha256(same.encode()).hexdigest())
    found = exact_copies.find_exact_copies(docs, limit=4).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_directory_splits_only_full_buckets(spark):
    rng = random.Random(5)
    keys = [rng.getrandbits(57) for _ in range(40)] + [rng.getrandbits(60) for _ in range(60)]  # the first eighth is crowded
    table = spark.createDataFrame([(k, str(k)) for k in keys + keys[:30]], "key long, digest string")
    directory, depth = exact_copies.build_directory(table, 130, limit=4)

    def bucket_of(key: int, node: int = 1, bits: int = 0) -> int:
        held = [k for k in keys if (k + (1 << 60)) >> (60 - bits) == node]
        if len(held) <= 4 or bits == depth:
            return node
        return bucket_of(key, 2 * node + (key >> (59 - bits) & 1), bits + 1)

    found = {r["slot"]: r["bucket"] for r in directory.collect()}
    assert found == {k >> (60 - depth): bucket_of(k) for k in keys}


def test_texts_that_share_a_key_form_a_chain(spark):
    """Digests are made up so that two texts meet in one key."""
    rows = [(1, 10, 5, "aa", 7, 1), (2, 11, 9, "ab", 7, 1), (3, 12, 6, "aa", 7, 1), (20, 13, 6, "aa", 7, 1), (4, 14, 1, "cc", 8, 1)]
    entries = spark.createDataFrame(rows, "_row long, doc_id long, chars int, digest string, key long, bucket long")
    chains = {r["key"]: {(e["digest"], e["keep_id"], e["group_size"]) for e in r["chain"]} for r in exact_copies.build_index(entries).collect()}
    assert chains == {7: {("aa", 12, 3), ("ab", 11, 1)}, 8: {("cc", 14, 1)}}


def test_extra_columns_may_have_any_names(spark):
    names = ["doc_id", "text", "source", "_row", "document", "copies", "kept", "key", "bucket", "first_row", "size"]
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "a", *range(8)), (2, text, "a", *range(8))], names)
    for drop in (exact_copies.drop_exact_copies, simhash.drop_near_copies):
        assert [tuple(r) for r in drop(docs).collect()] == [(1, text, "a", *range(8))]
    mixed = mixing.take_mix(docs)
    assert mixed.columns == names and sorted(tuple(r) for r in mixed.collect()) == sorted(tuple(r) for r in docs.collect())
    found = [exact_copies.find_exact_copies(docs), simhash.find_near_copies(docs), mixing.mix_sources(docs)]
    assert [r.count() for r in found] == [2, 2, 2]


def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(texts, docs):
    prints = {t[0]: plain_fingerprint(t[1] or "") for t in texts}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash.find_near_copies(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_close_fingerprints_finds_each_pair_once(spark):
    rng = random.Random(1)
    bits = {rng.getrandbits(64) for _ in range(40)}
    bits |= {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in list(bits) for _ in range(4)}
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    pairs = simhash.close_fingerprints(spark.createDataFrame(list(enumerate(signed)), "node long, bits long")).collect()
    mask = (1 << 64) - 1
    expected = sorted((i, j) for i in range(len(signed)) for j in range(i + 1, len(signed)) if ((signed[i] ^ signed[j]) & mask).bit_count() <= 3)
    assert sorted(tuple(sorted(p)) for p in pairs) == expected


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60) if i != 30] + [(5, 5), (2, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_repeated_passages(texts, docs):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(texts, key=lambda t: t[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_mixing_meets_targets(texts, docs):
    targets = mixing.source_targets({"a": 100, "b": 100, "c": 10, None: 100})
    assert targets["c"] == 30 and sum(targets.values()) == pytest.approx(310)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken: dict[float, int] = {}
    for r in rows:
        taken[r["target"]] = taken.get(r["target"], 0) + r["taken"]
    assert all(abs(t - n) <= max(0.05 * t, 10) for t, n in taken.items())
    assert mixing.take_mix(docs).columns == docs.columns


def test_mixing_serves_the_queue_behind_a_long_document(spark):
    """Both sources should send 1200 words; wherever the long document stands, short ones fill the rest."""
    for long_id in (1000, 1001, 1002, 1003):
        rows = [(i, "a", "w " * 10) for i in range(90)] + [(long_id, "a", "w " * 1000)] + [(2000 + i, "b", "w " * 10) for i in range(50)]
        found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 1)).collect()
        assert {r["target"] for r in found} == {1200.0}
        assert [sum(r["taken"] for r in found if (r["doc_id"] >= 2000) == b) for b in (False, True)] == [1200, 1200]
        assert all(0 <= r["copies"] <= 3 for r in found)


def test_repeated_and_null_ids_stay_apart(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6)]
    ids = [1, 1, None, None, 2, None]
    rows = [(i, "a", t) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows + rows, "doc_id long, source string, text string").repartition(3)
    for drop in (exact_copies.drop_exact_copies, simhash.drop_near_copies):
        assert sorted(r["text"] for r in drop(docs).collect()) == sorted(texts)
    assert sum(r["kept"] for r in exact_copies.find_exact_copies(docs).collect()) == 6
    assert sorted(r["text"] for r in mixing.take_mix(docs).collect()) == sorted(texts + texts)


def test_machine_learns_pairs_of_terms(spark):
    """Made-up labels: only the insult next to a group is toxic, each alone is not."""
    rng = np.random.default_rng(0)
    rows = [[int(a), 2 + int(b)] for a, b in rng.integers(0, 2, (600, 2))]
    labels = np.array([float(r == [1, 3]) for r in rows])
    machine = toxicity.fit_machine(rows, labels, [10, 11, 12, 13])
    assert machine.score([1, 3]) > 0.7 and max(machine.score(r) for r in ([0, 2], [1, 2], [0, 3])) < 0.3


def test_copies_of_a_text_count_once(spark):
    """Made-up texts: a toxic one of many words fills half the rows; the insult is in few others."""
    copied = " ".join(f"word{i}" for i in range(3000))
    texts = [copied] * 150 + [f"plain text {i % 97} {i % 89}" + " you grobian" * (i % 5 == 0) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.expr("doc_id < 150 or text like '%grobian'")).cast("int").alias("toxic"))
    score = toxicity.toxicity_score(toxicity.train_toxicity(docs, labels))
    unseen = spark.createDataFrame([("a grobian",), ("a text",)], "text string")
    insult, plain = (r[0] for r in unseen.select(score).collect())
    assert insult >= 0.7 > 0.3 > plain


def test_toxicity_of_unseen_documents(spark, docs):
    text = F.concat(F.coalesce("text", F.lit("")), F.when(F.col("kept") % 3 == 0, " you grobian").otherwise(""))
    marked = docs.withColumn("text", text)
    labels = docs.select("doc_id", (F.col("kept") % 3 == 0).cast("int").alias("toxic"))
    machine = toxicity.train_toxicity(marked, labels.where("doc_id % 2 = 0"))
    wrong = marked.where((toxicity.toxicity_score(machine) >= 0.7) != (F.col("kept") % 3 == 0))
    assert wrong.count() == 0
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


PAGE = """<html><head><title>t</title><script>var a="</p>"</script></head><body><nav><ul><li><a href="/">Home, sweet.</a></li></ul></nav>
<div class="cookie-notice">We use cookies, always.</div><div id=main><h1>Head &amp; line</h1><p>First <b>bold</b>word,\n with  more text.<br>Next; line.
<p>Second &lt;one&gt;, longer than the first one.</div><div class="comments"><p>I do not agree, not at all, never.</p></div>
<form><p>Your name, please.</p></form><footer>&copy; somebody, somewhere.</footer><p class=x"""


def test_main_text():
    assert extraction.main_text(PAGE) == "Head & line First boldword, with more text. Next; line. Second <one>, longer than the first one."
    assert extraction.main_text("") == extraction.main_text("<!-- only <p>this</p>") == ""
    assert extraction.main_text("plain") == "plain"


LONG = "A sentence of the article, with a comma, and some more words to read. "


@pytest.mark.parametrize("page", [
    f"<article><h1>Headline</h1><div class=lead>The lead.</div><div class=text><p>{LONG * 5}</p><p>{LONG * 4}</p></div></article>",
    f"<div><h1>Headline</h1><div>The lead.</div><div><p>{LONG * 5}</p><p>{LONG * 4}</p></div></div>",
    f"<article><header class=entry-header><h1>Headline</h1></header><section><p>The lead.<p>{LONG * 5}</section><section><p>{LONG * 4}</section></article>",
])
def test_main_text_has_all_parts_of_an_article(page):
    menu, footer = "<nav><a href=/>Home</a></nav>", "<footer>Imprint, contact.</footer>"
    assert extraction.main_text(f"<body>{menu}{page}{footer}</body>") == f"Headline The lead. {LONG * 9}".strip()


@pytest.mark.parametrize("page", [
    "<form>{menu}<div><p>{text}</p><p>{text}</p></div>{side}</form>",
    "{menu}<div class='content has-sidebar'><p>{text}</p><p>{text}</p>{side}</div>",
    "{menu}<div><div class=elementor-widget><p>{text}</p></div><div class=elementor-widget><p>{text}</p></div></div>{side}",
])
def test_names_of_side_matter_do_not_drop_the_article(page):
    menu, side = "<nav><a href=/>Home</a></nav>", "<div class=sidebar><p>Also read this.</p></div>"
    assert extraction.main_text(page.format(menu=menu, side=side, text=LONG * 5)) == f"{LONG * 5}{LONG * 5}".strip()


@pytest.mark.parametrize("page", [
    "<div><h1>Headline.</h1><p>{text}</p></div><div class=comments><p>{long}</p><p>{long}</p></div>",
    "<article><h1>Headline.</h1><p>{text}</p><section id=comments><p>{long}</p><p>{long}</p></section></article>",
    "<div class='cookie-notice'><p>{long}</p></div><div><h1>Headline.</h1><p>{text}</p></div>",
    "<div id=cookieNotice><p>{long}</p></div><div class=post><h1>Headline.</h1><p>{text}</p></div><ol class=comment-list><li>{long}</li></ol>",
    "<h1>Headline.</h1><div id=side-effects><p>{text}</p></div><aside>{long}</aside>",
    "<h1>Headline.</h1><div class=search-history><p>{text}</p></div><div role=navigation>{long}</div>",
])
def test_side_matter_goes_however_long_it_is(page):
    assert extraction.main_text(page.format(text=LONG * 2, long=LONG * 9)) == f"Headline. {LONG * 2}".strip()


def test_deeply_nested_pages_take_linear_time():
    start = time.monotonic()
    assert extraction.main_text("<div>" * 10_000 + "word") == "word"
    assert extraction.main_text("<div>a, b<span>" * 10_000).count("a, b") == 10_000
    assert time.monotonic() - start < 5


def test_short_article_stays_without_a_long_footer():
    assert extraction.main_text(f"<article><h1>Short.</h1><p>One line.</p></article><footer>{LONG * 3}</footer>") == "Short. One line."


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = {
        "http://a.Example.NET/en/1?x": ("example.net/en/", "allow"), "https://example.net/de": ("net/", "block"), "http://net": (None, "allow"),
        "ftp://x.org/fr/#a": ("org/fr/", "allow"), "x.org/fr/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://badnet/": (None, "allow"),
    }
    urls |= {f"http://h{i}.com/{i}": (None, "allow") for i in range(400)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_cascade_is_exact(spark):
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("key % 7 = 0")
    cascade = url_rules.build_cascade(listed, universe)
    assert universe.where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_personal_data(spark):
    """All names, numbers and addresses are made up."""
    texts = [
        "Mail Ann.Lee@mail5.example.com or ann.lee@mail5.example.com, call +1 (988) 555-2485.", "+1 988 555 2485! Mrs. Keller met Mr. Keller and Frau Weiß",
        "Госпожа Иванова 10.20.30.40 password=abc123", None, "", "nothing here: 12.5 and 2024",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.replace_personal_data(docs, "k").collect()}
    assert [found[i]["replaced"] for i in range(6)] == [3, 4, 3, 0, 0, 0]
    assert [found[i]["text"] for i in (3, 4, 5)] == texts[3:]
    mails = re.findall(r"\S+@\S+\.com", found[0]["text"])
    assert mails[0].lower() == mails[1] != "ann.lee@mail5.example.com" and mails[0][0].isupper()
    phones = [re.sub(r"\D", "", re.search(r"\+[\d() -]+\d", found[i]["text"])[0]) for i in (0, 1)]
    assert phones[0] == phones[1] != "19885552485"
    assert re.search(r"Mrs\. \w+a met", found[1]["text"]) and "Keller" not in found[1]["text"]
    assert re.search(r"Госпожа [А-Я][а-я]+а ", found[2]["text"]) and "abc123" not in found[2]["text"]


def test_personal_data_in_many_spellings(spark):
    """All names, numbers and secrets are made up."""
    private = {
        "password: hunter22": "hunter22", 'token="x9y8z7"': "x9y8z7", "api_key=k3k3k3": "k3k3k3", 'TOKEN = "Q1w2e3"': "Q1w2e3", '{"Password": "two words7"}': "two words7",
        "DB_PASSWORD='s3cr3t'": "s3cr3t", "Call (212) 555-0123 now": "555-0123", "Call 212-555-0123.": "555-0123", "Tel. 030/1234567": "1234567", "Tél. 01 23 45 67 89": "23 45 67",
        "8 (495) 123-45-67": "123-45-67", "0049 30 1234567": "1234567", "Ask Dr. Keller": "Keller", "Prof. Dr. Keller": "Keller", "Herr Dr. Keller": "Keller", "MR. KELLER": "KELLER", "mrs. Keller": "Keller",
    }
    public = ["On 01-02-2024 10:30", "2024-01-30 and 01.02.2024", "password=***", "I miss London", "10 000 000 of 0.123", "The secretary: Monday"]
    docs = spark.createDataFrame(list(enumerate([*private, *public])), "doc_id long, text string")
    found = [r["text"] for r in personal_data.replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert [t for t, hidden in zip(found, private.values()) if hidden in t] == []
    assert found[len(private) :] == public


def test_stand_ins_grow_when_all_short_ones_are_taken(spark):
    """All passwords are made up."""
    docs = spark.createDataFrame([(i, f"password={i}") for i in range(10)], "doc_id long, text string")
    found = {r["text"] for r in personal_data.replace_personal_data(docs, "k").collect()}
    assert len(found) == 10 and not found & {f"password={i}" for i in range(10)}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(900, 12))] + [[1.0] * 12] * 300 + [None, [0.0] * 12, [float("nan")] * 12, [None] * 12]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, shard_vectors=400).collect()
    unit = np.array(vectors[:1200])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        best = np.lexsort([np.arange(1200), -near])[:5].tolist()
        mine = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(mine) == 5
        hits += len(set(best) & set(mine))
    assert hits >= 0.95 * 24 * 5


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        packing.pack_documents(none, os.environ["TOKENIZER_DIR"]), exact_copies.find_exact_copies(none), simhash.find_near_copies(none),
        repeated_passages.drop_repeated_passages(none), mixing.mix_sources(none), personal_data.replace_personal_data(none, "k"),
        none.select(toxicity.toxicity_score(toxicity.train_toxicity(none, labels))),
        extraction.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
        url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("net", "/", "block")]),
        neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_cells_of_fingerprints_are_not_broadcast(spark, tmp_path):
    """A small file of fingerprints still makes many rows, too many for one machine."""
    path = str(tmp_path / "fingerprints")
    spark.range(5000).select(F.col("id").alias("node"), F.xxhash64("id").alias("bits")).write.parquet(path)
    pairs = simhash.close_fingerprints(spark.read.parquet(path))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
