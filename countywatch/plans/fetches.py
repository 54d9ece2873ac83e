"""Fetch-log reports: snapshot currency, reliability, volumes and lateness.

The fetch log has one row per attempt (feeds × days), so per-day grids are
built by exploding each feed's date range rather than by a cross join.
Per-snapshot tables are small (one row per fetch) and joined back to the
record tables after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.joins import broadcast_if_small
from countywatch.plans.cleaning import clean_air, clean_water
from countywatch.sources.files import write_csv
from countywatch.session import run_folder
from countywatch.sources.tables import FeedTables

FEEDS = {"air_enforcement": "air_actions", "water_enforcement": "water_actions"}


def day_grid(fetch_log: DataFrame) -> DataFrame:
    """(feed, day) for every feed and every day of the log's whole span."""
    days = fetch_log.select(F.to_date("requested_at").alias("d"))
    lo, hi = days.agg(F.min("d")).scalar(), days.agg(F.max("d")).scalar()
    feeds = fetch_log.select("feed").distinct()
    return feeds.select("feed", F.explode(F.sequence(lo, hi)).alias("day"))


def per_day(fetch_log: DataFrame) -> DataFrame:
    """Attempts, success and the day's largest successful fetch per feed."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return fetch_log.groupBy("feed", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(ok).alias("succeeded"),
        F.max(F.when(ok, F.col("fetch_id"))).alias("ok_fetch_id"))


def snapshot_status(fetch_log: DataFrame) -> DataFrame:
    """Current snapshot and staleness per feed and day."""
    grid = day_grid(fetch_log).join(per_day(fetch_log), ["feed", "day"], "left")
    running = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    current = F.max(F.when(F.col("ok_fetch_id").isNotNull(),
                           F.struct(F.col("ok_fetch_id").alias("id"), F.col("day").alias("on")))).over(running)
    g = grid.withColumn("current", current)
    return g.select(
        "feed", "day",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce("succeeded", F.lit(False)).alias("succeeded"),
        F.col("current.id").alias("current_fetch_id"),
        F.datediff("day", F.col("current.on")).cast("int").alias("stale_days"))


def reliability(fetch_log: DataFrame) -> DataFrame:
    """Attempts, failures by kind and the longest run of days without success."""
    counts = fetch_log.groupBy("feed").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(F.col("status") == 200).cast("long").alias("successes"),
        F.count_if(F.col("status").isNull()).cast("long").alias("connection_errors"),
        F.count_if(F.col("status") != 200).cast("long").alias("http_errors"))
    days = (day_grid(fetch_log).join(per_day(fetch_log), ["feed", "day"], "left")
            .where(~F.coalesce(F.col("succeeded"), F.lit(False))))
    # Gaps and islands: consecutive failed days share day - row_number.
    w = Window.partitionBy("feed").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("feed", "island").agg(F.count(F.lit(1)).alias("run"))
    gaps = runs.groupBy("feed").agg(F.sum("run").cast("int").alias("days_without_success"),
                                    F.max("run").cast("int").alias("longest_gap_days"))
    return counts.join(gaps, "feed", "left").select(
        "feed", "attempts", "successes", "connection_errors", "http_errors",
        F.coalesce("days_without_success", F.lit(0)).alias("days_without_success"),
        F.coalesce("longest_gap_days", F.lit(0)).alias("longest_gap_days"))


def rows_per_fetch(tables: FeedTables) -> DataFrame:
    """(feed, fetch_id, rows) over both record tables, copies counted."""
    parts = []
    for feed, table in FEEDS.items():
        df = getattr(tables, table)
        parts.append(df.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed).alias("feed"), "fetch_id", "rows"))
    return parts[0].unionByName(parts[1])


def row_counts(tables: FeedTables) -> DataFrame:
    """Rows per successful snapshot and the change from the feed's previous one."""
    ok = tables.fetch_log.where(F.col("status") == 200).select("fetch_id", "feed", "requested_at")
    joined = ok.join(rows_per_fetch(tables), ["feed", "fetch_id"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    w = Window.partitionBy("feed").orderBy("fetch_id")
    return joined.select("fetch_id", "feed", "requested_at", "rows",
                         (F.col("rows") - F.lag("rows").over(w)).alias("change"))


def lateness(air: DataFrame, fetch_log: DataFrame, grace_days: int = 30) -> DataFrame:
    """Per air snapshot: dated rows, rows dated before the watermark and how late.

    The watermark of a snapshot is the latest event date of all earlier
    snapshots minus ``grace_days``. Event dates after the snapshot's own
    request day are typing errors and are ignored.
    """
    requested = broadcast_if_small(fetch_log.select("fetch_id", F.to_date("requested_at").alias("req_day")))
    rows = (air.select("fetch_id", "pos", tx.leading_date("achieved_date").alias("d")).distinct()
            .join(requested, "fetch_id", "left")
            .withColumn("d", F.when(F.col("d") <= F.col("req_day"), F.col("d"))))
    per_fetch = rows.groupBy("fetch_id").agg(F.max("d").alias("max_d"))
    before = Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_fetch.select("fetch_id", F.date_sub(F.max("max_d").over(before), grace_days).alias("mark"))
    scored = rows.join(broadcast_if_small(marks), "fetch_id")
    late = F.col("d") < F.col("mark")
    return scored.groupBy("fetch_id").agg(
        F.count("d").cast("long").alias("dated_rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, F.datediff("mark", "d"))).cast("int").alias("max_days_late"))


def current_snapshots(fetch_log: DataFrame) -> DataFrame:
    """(feed, fetch_id, requested_at) of each feed's latest successful fetch."""
    feeds = fetch_log.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    ok = (fetch_log.where(F.col("status") == 200).groupBy("feed")
          .agg(F.max_by(F.struct("fetch_id", "requested_at"), "fetch_id").alias("c")))
    return feeds.join(ok, "feed", "left").select("feed", "c.fetch_id", "c.requested_at")


def fetch_and_clean(tables: FeedTables, output_dir: str) -> DataFrame:
    """Land and clean each feed's current snapshot; report what each holds.

    For every feed the latest status-200 snapshot is selected (a failed
    attempt never replaces it), its records are stored as raw JSON
    (replacing the feed's previous file) and its cleaned records as a CSV
    with header. Returns one row per feed.
    """
    current = current_snapshots(tables.fetch_log)
    cleaners = {"air_enforcement": clean_air, "water_enforcement": clean_water}
    reports = []
    for row in current.collect():
        feed, fetch_id = row["feed"], row["fetch_id"]
        raw = getattr(tables, FEEDS[feed])
        snap = raw.where(F.col("fetch_id") == F.lit(fetch_id))
        if fetch_id is not None:
            snap.orderBy("pos").write.mode("overwrite").json(f"{output_dir}/raw/{feed}")
            write_csv(cleaners[feed](snap).orderBy("pos"), f"{output_dir}/clean/{feed}_cleaned")
        cleaned = cleaners[feed](snap)
        reports.append(cleaned.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                   F.count_distinct("ai_combined").cast("long").alias("facilities"))
                       .select(F.lit(feed).alias("feed"), "rows", "facilities"))
    counts = reports[0].unionByName(reports[1])
    return current.join(counts, "feed").select("feed", "fetch_id", "requested_at", "rows", "facilities")


# ---------------------------------------------------------------- entry points

def feed_snapshot_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and day: the current snapshot and how stale it is."""
    return snapshot_status(FeedTables(spark, source_dir).fetch_log)


def fetch_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: attempts, failures by kind and the longest gap in days."""
    return reliability(FeedTables(spark, source_dir).fetch_log)


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per successful snapshot and the change from the previous one."""
    return row_counts(FeedTables(spark, source_dir))


def late_arriving_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per air snapshot, actions dated well behind earlier snapshots."""
    t = FeedTables(spark, source_dir)
    return lateness(t.air_actions, t.fetch_log)


def daily_fetch_and_clean(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily job over the landed feeds, writing into ``output_dir``."""
    return fetch_and_clean(FeedTables(spark, source_dir), output_dir or run_folder(spark, "daily_fetch"))
