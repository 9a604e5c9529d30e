"""Mixing sources in given proportions by weighted fair queueing.

Every source is a queue of its documents in random order. A document's virtual finish
time is the number of words its source has sent once the document is through, divided
by the words the source should send in all. Serving all queues in order of finish time
keeps every source at its share at any moment; the mix ends when the total budget is
used up. A source that should send more words than it has starts over, at most
``max_repeats`` times in all. A document that is too long for what its source still
lacks is skipped, and the queue behind it is served until nothing fits.

Running sums are taken in two steps, over slots of a queue and then within each slot,
so a source that holds most documents is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import ROW, WORD, documents, fields, numbered, stored, whole_text

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
ORDER_SEED = 17
LAST_PLACE = (1 << 63) - 1
SIZE_STEPS = 8  # steps by which waiting documents are told apart, for every doubling of their size


def source_targets(words: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words that each source should send, all sources together as many as there are.

    Sources weigh ``weights`` in turn, in order of their names' code points, a null name
    last. No target exceeds ``max_repeats`` times the source's words; what is over goes
    to the other sources by weight.
    """
    names = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(words.values())), [s for s in names if words[s]]
    while open_names:
        share = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if share * weight[s] > max_repeats * words[s]]
        if not full:
            targets |= {s: share * weight[s] for s in open_names}
            break
        for s in full:
            targets[s] = float(max_repeats * words[s])
            left -= targets[s]
        open_names = [s for s in open_names if s not in targets]
    return {s: targets.get(s, 0.0) for s in names}


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts the words of the whole text (none in a null one), ``copies`` is how
    often the mix takes the document and ``taken`` the words it takes so. Documents
    without words are taken never or as often as their place in the queue says, which
    adds no words. Rows that repeat a ``doc_id`` queue separately. The order depends on
    ``doc_id``, or on the text where that is null, so reruns agree. An empty table gives an empty result.
    """
    return mixed_rows(docs.select("doc_id", "source", "text").withColumn(ROW, F.monotonically_increasing_id()), weights, max_repeats).drop(ROW)


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The result of ``mix_sources`` with the number ``ROW`` that each document has."""
    spark = docs.sparkSession
    by_text = F.xxhash64(F.lit(ORDER_SEED), whole_text())
    order = F.when(F.col("doc_id").isNull(), by_text).otherwise(F.xxhash64(F.lit(ORDER_SEED), "doc_id"))
    sized = stored(
        docs.select(ROW, "doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), order.alias("order")),
        "document-sizes",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    words = {r["source"]: r["words"] for r in sums}
    rows = sum(r["n"] for r in sums)
    targets = source_targets(words, weights, max_repeats)
    sources = spark.createDataFrame(
        [(i, s, words[s], t) for i, (s, t) in enumerate(targets.items())],
        "queue int, name string, source_size long, target double",
    )

    bits = max(1, math.ceil(math.log2(max(rows, 1)) / 2))
    queued = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .select(ROW, "doc_id", "size", "order", "queue", "source_size", "target", F.shiftrightunsigned("order", 64 - bits).alias("slot"))
    )
    before = Window.partitionBy("queue").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        queued.groupBy("queue", "slot").agg(F.sum("size").alias("slot_size"))
        .select("queue", "slot", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("queue", "slot").orderBy("order", "doc_id", ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = stored(
        queued.join(slots, ["queue", "slot"]).withColumn("sent", F.col("before") + F.sum("size").over(within))
        .select(ROW, "doc_id", "size", "order", "slot", "queue", "source_size", "target", "sent"),
        "queued-documents",
    )
    end = min(1.0, last_finish_time(timed, sum(words.values()), max_repeats, 1 << bits))  # at 1 a queue has its words
    through = sum((finish_time(i) <= F.lit(end)).cast("int") for i in range(max_repeats))
    # a place is a slot in one round of the queue; null once the document is through
    places = [F.when(finish_time(i) > F.lit(end), F.col("slot") + F.lit(i << bits)) for i in range(max_repeats)]
    mixed = timed.withColumn("copies", F.coalesce(through, F.lit(0))).withColumn("places", F.array(*places))
    spans, single = fill_up(mixed)
    in_span = F.filter("places", lambda p: F.exists("spans", lambda s: p.between(s["first"], s["last"]) & F.col("size").between(1, s["room"])))
    copies = F.col("copies") + F.coalesce(F.size(F.when(F.col("spans").isNotNull(), in_span).otherwise(F.array())), F.lit(0)) + F.coalesce("more", F.lit(0))
    return (
        mixed.join(F.broadcast(spans), "queue", "left").join(F.broadcast(single), ROW, "left")
        .select(ROW, "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def fill_up(mixed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What sources take behind documents that are too long for them.

    Every source goes on through its queue and takes each document that fits in what it
    lacks. Up to the slot where the room runs out all fitting documents are taken:
    ``queue, spans`` of places with the ``room`` there. Within that slot they are taken one
    by one: ``ROW, more``. Behind it only documents shorter than the rest of the room are
    left to try, so a few steps do. A summary of the words in each slot, by size of their
    documents, tells how far a step has to read.
    """
    spark = mixed.sparkSession
    sums = mixed.groupBy("queue", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    open_queues = {r["queue"]: (-1, int(r["target"] - r["taken"])) for r in sums}
    waiting = mixed.where("size > 0").select(ROW, "queue", "order", "doc_id", "size", F.explode("places").alias("place")).where("place is not null")
    summary = stored(
        waiting.groupBy("queue", "place", F.ceil(SIZE_STEPS * F.log2("size")).alias("step")).agg(F.sum("size").alias("size")), "waiting-words"
    )
    spans: dict[int, list[tuple[int, int, int]]] = {}
    more: Counter[int] = Counter()
    while open_queues := {q: (at, room) for q, (at, room) in open_queues.items() if room > 0}:
        rooms = [(q, at, room, math.floor(SIZE_STEPS * math.log2(room))) for q, (at, room) in open_queues.items()]
        state = spark.createDataFrame(rooms, "queue int, at long, room long, room_step long")
        enough = where_full(summary.join(F.broadcast(state), "queue").where("place > at and step <= room_step"))
        reach = [(q, at, room, enough[q]["place"] if q in enough else LAST_PLACE) for q, (at, room) in open_queues.items()]
        state = spark.createDataFrame(reach, "queue int, at long, room long, reach long")
        fits = waiting.join(F.broadcast(state), "queue").where("place > at and place <= reach and size <= room")
        stops = where_full(fits)
        for q, (at, room) in open_queues.items():
            spans.setdefault(q, []).append((at + 1, stops[q]["place"] - 1 if q in stops else LAST_PLACE, room))
        open_queues = {q: (stop["place"], open_queues[q][1] - stop["before"]) for q, stop in stops.items()}
        last = spark.createDataFrame([(q, at) for q, (at, _) in open_queues.items()], "queue int, place long")
        for r in fits.join(F.broadcast(last), ["queue", "place"]).orderBy("queue", "order", "doc_id", ROW).select("queue", "size", ROW).collect() if stops else ():
            at, room = open_queues[r["queue"]]
            if r["size"] <= room:
                more[r[ROW]] += 1
                open_queues[r["queue"]] = (at, room - r["size"])
    return (
        spark.createDataFrame(list(spans.items()), "queue int, spans array<struct<first long, last long, room long>>"),
        spark.createDataFrame(list(more.items()), f"{ROW} long, more int"),
    )


def where_full(fits: DataFrame) -> dict[int, Row]:
    """By queue, the first ``place`` at which the sizes sum up to more than the ``room``,
    with the sum ``before`` it. A queue whose sizes all fit is absent."""
    running = F.sum("words").over(Window.partitionBy("queue").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    full = (
        fits.groupBy("queue", "room", "place").agg(F.sum("size").alias("words")).withColumn("through", running)
        .where("through > room").groupBy("queue").agg(F.min(F.struct("place", (F.col("through") - F.col("words")).alias("before"))).alias("stop"))
    )
    return {r["queue"]: r["stop"] for r in full.collect()}


def finish_time(repeat):
    """Virtual finish time of a document's copy, counting repeats from 0."""
    return (F.col("source_size") * repeat + F.col("sent")) / F.nullif("target", F.lit(0.0))


def last_finish_time(timed: DataFrame, budget: int, max_repeats: int, slots: int) -> float:
    """Where the mix ends when all copies are served by finish time up to ``budget`` words.

    The copies are sorted into ranges of finish time; only the range in which the budget
    runs out is sorted further.
    """
    copies = (
        timed.where("size > 0")
        .select("size", F.explode(F.array(*[finish_time(i) for i in range(max_repeats)])).alias("finish"))
        .withColumn("range", F.floor(F.col("finish") * slots))
    )
    served = 0
    ranges = copies.groupBy("range").agg(F.sum("size").alias("words")).where(F.col("range") <= 2 * slots).orderBy("range").collect()
    for r in ranges:
        if served + r["words"] >= budget:
            running = F.sum("size").over(Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, Window.currentRow))
            last = copies.where(F.col("range") == r["range"]).select("finish", (running - F.col("size") / 2).alias("words"))
            return last.where(F.col("words") <= budget - served).agg(F.max("finish")).first()[0] or r["range"] / slots
        served += r["words"]
    return float(max_repeats * 2)


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents in the mix, each as often as it is taken, with their columns."""
    rows = numbered(docs)
    copies = mixed_rows(fields(rows, "doc_id", "source", "text")).where("copies > 0").select(ROW, "copies")
    return documents(rows.join(copies, ROW).select("document", F.explode(F.sequence(F.lit(1), "copies"))))
