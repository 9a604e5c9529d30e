"""Replaying the log of run requests.

Each request is a daily run over ``first_day .. last_day`` (none when reversed) for
one account or, when ``account_id`` is NULL, for every account, in ``append`` or
``replace`` mode. For each covered day D it cleans, per export object named for D,
the latest version uploaded by the time of the request; ``append`` adds the cleaned
rows to their own dates, ``replace`` keeps the rows dated D and replaces the account's
rows of D. It then curates D for the account from the cleaned rows stored at that
moment, appending or replacing the account's curated rows of D the same way.

Rather than executing thousands of small runs one after another, the final row
counts are derived in a few set-based passes. Requests are ordered by
``(requested_at, run_id)``. A version of an object named for day ``d`` is read by the
requests between its upload and the next one's, and each of them stores its rows of day
``x`` once. What a request stores or curates before the last replace of ``x`` is wiped by
it. So the rows of a version count from a first key to a last key, and what remains is to
count requests between two keys:

* *reads*: requests that take rows of ``x`` from objects named for ``d``;
* *curations*: requests that cover ``x``, each of which curates what was stored by then.
  A stored row is curated by the request that stores it and by every later curation, a
  workout type by every curation from the first request on that stores it.

Both are running counts from the latest key down. Requests for every account are counted
once for each pair of days, not for each account, and the counts of an account then add
its own requests. No request is ever paired with the uploads it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.exports import parse_daily_exports
from vitalake.sources.lake import stored
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, daily_exports

_c = F.col


def request_days(requests: DataFrame) -> DataFrame:
    """One row per request and covered day: ``key`` (the replay order), ``run_account``,
    ``mode`` and ``covered``."""
    r = requests.where(_c("first_day") <= _c("last_day"))
    return r.select(
        F.struct("requested_at", "run_id").alias("key"),
        _c("account_id").alias("run_account"),
        F.coalesce(_c("mode"), F.lit("append")).alias("mode"),
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("covered"),
    )


def _key_at(moment: Column) -> Column:
    """The key before those of all requests made at ``moment`` or later."""
    return F.when(moment.isNotNull(), F.struct(moment.alias("requested_at"), F.lit(None).cast("bigint").alias("run_id")))


def version_spans(files: DataFrame) -> DataFrame:
    """Per version of a single-day export the keys between which requests read it:
    ``file_id, account_id, d, since, until`` (``until`` is NULL for the latest version)."""
    versions = daily_exports(files, current=False).where(_c("created_at").isNotNull())
    uploads = Window.partitionBy("object_key").orderBy("created_at", "file_id")
    return versions.select(
        "file_id", "account_id", _c("name_day").alias("d"),
        _key_at(_c("created_at")).alias("since"), _key_at(F.lead("created_at").over(uploads)).alias("until"),
    )


def version_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, dataset, x, workout_type, rows``: the cleaned rows of every version by
    their day ``x`` (NULL for rows without a time) and, for workouts, their type."""
    x = F.when(_c("year").isNotNull(), F.make_date("year", "month", "day")).alias("x")
    out = []
    for dataset in (HEALTH, WORKOUTS):
        cleaned = parse_daily_exports(files, lines, dataset, current=False).cleaned
        kind = F.when(_c("start").isNotNull(), _c("workout_type")) if dataset == WORKOUTS else F.lit(None).cast("string")
        rows = cleaned.select("file_id", F.lit(dataset).alias("dataset"), x, kind.alias("workout_type"))
        out.append(rows.groupBy("file_id", "dataset", "x", "workout_type").agg(F.count(F.lit(1)).alias("rows")))
    return out[0].unionByName(out[1])


def _requests_of(groups: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """For each group of ``keys``, ``d`` and ``x`` its requests by ``key``, with ``reads``
    and ``curates`` 1 or 0."""
    takes = (_c("mode") == "append") | F.coalesce(_c("x") == _c("d"), F.lit(False))
    flags = lambda reads, curates: [*keys, "d", "x", "key", F.lit(reads).alias("reads"), F.lit(curates).alias("curates")]
    reading = groups.join(runs.withColumnRenamed("covered", "d"), [*keys, "d"]).where(takes).select(*flags(1, 0))
    curating = groups.join(runs.withColumnRenamed("covered", "x"), [*keys, "x"]).select(*flags(0, 1))
    return reading.unionByName(curating).groupBy(*keys, "d", "x", "key").agg(
        F.max("reads").alias("reads"), F.max("curates").alias("curates")
    )


def _from_latest(*keys: str):
    """Everything at the current key or later; and the order itself."""
    order = Window.partitionBy(*keys).orderBy(_c("key").desc())
    return order.rangeBetween(Window.unboundedPreceding, Window.currentRow), order


def _count_for_all(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds to each item what the requests for every account do from its ``key`` on:
    ``all_reads``, ``all_curations``, ``all_curated`` (curations summed over the reads that
    precede or are them), ``all_next`` (the next read) and ``all_next_curations`` (from it on)."""
    requests = _requests_of(items.select("d", "x").distinct(), runs, [])
    marked = items.withColumn("_item", F.lit(True)).unionByName(
        requests.withColumnsRenamed({"reads": "_reads", "curates": "_curates"}), allowMissingColumns=True
    )
    later, _ = _from_latest("d", "x")
    read = _c("_reads") == 1
    counted = marked.withColumn("all_curations", F.coalesce(F.sum("_curates").over(later), F.lit(0)))
    counted = counted.withColumns(
        {
            "all_reads": F.coalesce(F.sum("_reads").over(later), F.lit(0)),
            "all_curated": F.coalesce(F.sum(F.when(read, _c("all_curations"))).over(later), F.lit(0)),
            "all_next": F.min(F.when(read, _c("key"))).over(later),
            "all_next_curations": F.max(F.when(read, _c("all_curations"))).over(later),
        }
    )
    return counted.where("_item").drop("_item", "_reads", "_curates")


def _count_with_own(items: DataFrame) -> DataFrame:
    """Adds the counts over all requests that concern an item's account, from its ``key`` on:
    ``stores``, ``curated``, ``next_read`` and ``next_curations``.

    Between two neighbouring keys of an account lie only requests for every account, so
    its own later curations are the same for all of them."""
    later, order = _from_latest("account_id", "d", "x")
    before = lambda name: F.coalesce(F.lag(name).over(order), F.lit(0))
    own = items.withColumn("_own", F.sum("curates").over(later))
    own = own.withColumns({"_own_before": before("_own"), "_reads_between": _c("all_reads") - before("all_reads"),
                           "_curated_between": _c("all_curated") - before("all_curated")})
    here = F.when(_c("reads") == 1, _c("_own") + _c("all_curations"))
    between = F.when(_c("_reads_between") > 0, _c("_own_before") + _c("all_next_curations"))
    added = _c("_curated_between") + _c("_reads_between") * _c("_own_before") + F.coalesce(here, F.lit(0))
    return own.withColumns(
        {
            "stores": _c("all_reads") + F.sum("reads").over(later),
            "curated": F.sum(added).over(later),
            "next_read": F.least(_c("all_next"), F.min(F.when(_c("reads") == 1, _c("key"))).over(later)),
            "next_curations": F.max(F.greatest(here, between)).over(later),
        }
    )


def final_row_counts(requests: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """``table_name, account_id, year, month, day, rows`` stored after replaying every
    request, for partitions with rows."""
    runs = request_days(requests)
    for_all = runs.where(_c("run_account").isNull()).drop("run_account")
    for_one = runs.where(_c("run_account").isNotNull()).withColumnRenamed("run_account", "account_id")
    replaces = _c("mode") == "replace"
    resets_all = for_all.where(replaces).groupBy(_c("covered").alias("x")).agg(F.max("key").alias("_reset_all"))
    resets_one = for_one.where(replaces).groupBy("account_id", _c("covered").alias("x")).agg(F.max("key").alias("_reset_one"))

    rows = stored(version_rows(files, lines).join(version_spans(files), "file_id"), "version-rows")
    live = rows.join(resets_all, "x", "left").join(resets_one, ["account_id", "x"], "left")
    live = live.withColumn("since", F.greatest("since", "_reset_all", "_reset_one")).drop("_reset_all", "_reset_one")
    live = live.where(_c("until").isNull() | (_c("since") < _c("until")))

    # The rows of a version count from ``since`` on, less what counts from ``until`` on.
    ends = F.array(F.struct(_c("since").alias("key"), F.lit(1).alias("sign")), F.struct(_c("until").alias("key"), F.lit(-1).alias("sign")))
    points = live.withColumn("_end", F.explode(ends)).where(_c("_end.key").isNotNull()).select(
        "account_id", "d", "x", "_end.*", "until", "dataset", "workout_type", "rows", F.lit(0).alias("reads"), F.lit(0).alias("curates")
    )
    own = _requests_of(rows.select("account_id", "d", "x").distinct(), for_one, ["account_id"])
    counted = _count_with_own(_count_for_all(points.unionByName(own, allowMissingColumns=True), for_all))

    is_read = (_c("sign") == 1) & (_c("until").isNull() | (_c("next_read") < _c("until")))
    by_type = counted.where(_c("sign").isNotNull()).groupBy("account_id", "x", "dataset", "workout_type").agg(
        F.sum(_c("sign") * _c("rows") * _c("stores")).alias("cleaned"),
        F.sum(_c("sign") * _c("rows") * _c("curated")).alias("curated"),
        F.max(F.when(is_read & _c("workout_type").isNotNull(), _c("next_curations"))).alias("type_curated"),
    )
    curated = F.when(_c("dataset") == HEALTH, F.sum("curated")).otherwise(F.sum("type_curated"))
    by_day = by_type.groupBy("account_id", "x", "dataset").agg(F.sum("cleaned").alias("cleaned"), curated.alias("curated"))
    tables = F.array(*[F.struct(F.concat(F.lit(f"{zone}_"), "dataset").alias("table_name"), _c(zone).alias("rows")) for zone in ("cleaned", "curated")])
    return by_day.select("account_id", "x", F.inline(tables)).where(_c("rows") > 0).select(
        "table_name",
        "account_id",
        F.year("x").cast("int").alias("year"),
        F.month("x").cast("int").alias("month"),
        F.dayofmonth("x").cast("int").alias("day"),
        _c("rows").cast("bigint").alias("rows"),
    )
