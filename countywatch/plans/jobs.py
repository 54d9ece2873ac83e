"""Jobs that write: the warehouse refresh, the stored report and incremental loads.

Each entry point takes the source folder of raw tables and, optionally, the
warehouse folder to write. Without one, a fresh folder below the session's
shared checkpoint folder is used, so a run never mixes with an earlier one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.history import merge_history, version_openings, versions
from countywatch.operators.joins import broadcast_if_small, materialize
from countywatch.operators.keys import only_new_keys
from countywatch.plans import cleaning, reports
from countywatch.plans.facilities import HISTORY_ATTRS, history_rows
from countywatch.plans.water_cases import CASE, STATE_COLUMNS, merge_case_status, snapshot_changes
from countywatch.plans.register import facility_register
from countywatch.plans.wages import landed_revisions, long_wages, revise
from countywatch.plans.warehouse import AIR_COLUMNS, DEFAULT_RULES, FACT_TABLES, LANDING_ORDER, Rules, Warehouse, stage_facts
from countywatch.plans.warehouse import load_air as air_rows
from countywatch.session import run_folder
from countywatch.sources import landing
from countywatch.sources.files import write_csv
from countywatch.sources.feeds import request_feeds
from countywatch.sources.folder import RawFolder
from countywatch.sources.pages import SnapshotTables, land_pages
from countywatch.sources.tables import FeedTables, RawTables


def _warehouse(spark: SparkSession, job: str, warehouse_dir: str | None, rules: Rules) -> Warehouse:
    return Warehouse(spark, warehouse_dir or run_folder(spark, job), rules)


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Load dimension, wages and facts, rebuild the stored overview, check it.

    Safe to rerun, also after a stop midway: stored ids are kept, only new
    keys are appended and the report is replaced as a whole.
    """
    wh = _warehouse(spark, "refresh_warehouse", warehouse_dir, rules)
    return reports.refresh(spark, FeedTables(spark, source_dir), wh)


def materialize_overview(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse, then create or fully replace the stored overview."""
    wh = _warehouse(spark, "materialize_overview", warehouse_dir, DEFAULT_RULES)
    wh.load(FeedTables(spark, source_dir))
    return reports.materialize_report(wh)


def overview_from_store(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                        county: str | None = None, year: int | None = None) -> DataFrame:
    """The overview from the stored report if present, else from the base tables."""
    wh = _warehouse(spark, "overview_from_store", warehouse_dir, DEFAULT_RULES)
    if not wh.exists("air"):
        wh.load(FeedTables(spark, source_dir))
    return reports.overview_with_fallback(wh, county, year)


def load_county_dimension(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write (or extend) the stored county dimension and read it back."""
    wh = _warehouse(spark, "build_county_dim", warehouse_dir, DEFAULT_RULES)
    return wh.load_counties(FeedTables(spark, source_dir))


def last_fetch_before(fetch_log: DataFrame, feed: str, before: dt.date) -> DataFrame:
    """Largest successful fetch_id of ``feed`` requested before ``before``."""
    return (fetch_log.where((F.col("feed") == feed) & (F.col("status") == 200)
                            & (F.col("requested_at") < F.lit(before)))
            .agg(F.max("fetch_id").alias("cutoff")))


def append_new_air_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         cutoff_day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Incremental batch load of air facts.

    The stored table holds the load of all snapshots up to the last
    successful air fetch before ``cutoff_day``; the later snapshots form the
    batch. Only facility keys that the store lacks are appended, each from
    its first batch row in landing order. Returns the appended rows;
    running the batch again appends nothing.
    """
    t = FeedTables(spark, source_dir)
    wh = _warehouse(spark, "append_new_air_facts", warehouse_dir, DEFAULT_RULES)
    cutoff = last_fetch_before(t.fetch_log, "air_enforcement", cutoff_day).scalar()
    counties = wh.load_counties(t)
    lookup = wh.lookup()
    if not wh.exists("air"):
        stored_part = t.air_actions.where(F.col("fetch_id") <= cutoff)
        wh.fold_facts("air", air_rows(stored_part, lookup, keep_order=True))
    batch = air_rows(t.air_actions.where(F.col("fetch_id") > cutoff), lookup, keep_order=True)
    new_rows = stage_facts("air", only_new_keys(batch, wh.read("air"), ["ai_combined"]), counties)
    wh.append_facts("air", new_rows)
    return new_rows.drop(*LANDING_ORDER)


def merge_facility_history(spark: SparkSession, snapshot: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge one or more new air snapshots into the stored facility history.

    The current version of a facility is closed when a row with other
    attributes arrives; closed versions never change. Snapshots are merged
    in fetch_id order: one at or before the last merged snapshot changes
    nothing, so no older name becomes current again. The mark of the last
    snapshot is written after the history; a stop in between only makes the
    next run merge the same rows again, without effect.
    """
    rows = history_rows(snapshot, warehouse.rules)
    if warehouse.exists("facility_history"):
        if warehouse.exists("facility_history_mark"):
            mark = warehouse.read("facility_history_mark").scalar()
            rows = rows.where(F.col("fetch_id") > F.coalesce(mark, F.lit(-1)))
        rows = materialize(rows)
        if rows.isEmpty():
            return warehouse.read("facility_history")
        merged = merge_history(warehouse.read("facility_history"), rows, "ai", HISTORY_ATTRS)
    else:
        rows = materialize(rows)
        merged = versions(version_openings(rows, "ai", HISTORY_ATTRS), "ai", HISTORY_ATTRS)
    warehouse.replace("facility_history", merged)
    warehouse.replace("facility_history_mark", rows.agg(F.max("fetch_id").alias("fetch_id")))
    return warehouse.read("facility_history")


def merge_water_cases(spark: SparkSession, snapshot: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge new water snapshots into the stored case table by case number;
    later records replace earlier ones, and a replay writes nothing."""
    if warehouse.exists("water_cases"):
        stored = warehouse.read("water_cases")
        merged = materialize(merge_case_status(stored, snapshot))
        if merged.join(stored, [CASE, "last_fetch_id", "last_pos"], "left_anti").isEmpty():
            return stored
    else:
        empty = snapshot.sparkSession.createDataFrame([], snapshot.select(
            CASE, *[c for c in STATE_COLUMNS if c != "fetch_id"],
            F.col("fetch_id").alias("last_fetch_id"), F.col("pos").alias("last_pos")).schema)
        merged = merge_case_status(empty, snapshot)
    warehouse.replace("water_cases", merged)
    return warehouse.read("water_cases")


@contextmanager
def _no_new_version(warehouse: Warehouse, name: str) -> Iterator[None]:
    """Fail if the table is written in this block, which replays what it holds."""
    before = warehouse.path(name)
    yield
    if warehouse.path(name) != before:
        raise RuntimeError(f"merging a snapshot again changed the table {name}")


def merge_water_snapshots(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge all water snapshots, in order, into the stored case table; returns what each of them changed.

    The changes are found for all snapshots in one pass, and the table is
    written once. Then the newest and the first snapshot are merged again,
    which must change nothing; the job fails if it does.
    """
    water = FeedTables(spark, source_dir).water_actions
    wh = _warehouse(spark, "water_case_status_merge", warehouse_dir, DEFAULT_RULES)
    stored = wh.read("water_cases") if wh.exists("water_cases") else None
    changes = materialize(snapshot_changes(water, stored))
    merge_water_cases(spark, water, wh)
    with _no_new_version(wh, "water_cases"):
        for again in changes.agg(F.max("fetch_id"), F.min("fetch_id")).first():
            merge_water_cases(spark, water.where(F.col("fetch_id") == again), wh)
    return changes


def store_water_case_status(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the water snapshots into the stored case table and read back the current row of every case."""
    wh = _warehouse(spark, "water_case_status", warehouse_dir, DEFAULT_RULES)
    merge_water_cases(spark, FeedTables(spark, source_dir).water_actions, wh)
    return wh.read("water_cases").select(CASE, *[c for c in STATE_COLUMNS if c not in ("county", "fetch_id")], "last_fetch_id")


def store_facility_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the air snapshots into the stored facility history and read it back."""
    wh = _warehouse(spark, "facility_history", warehouse_dir, DEFAULT_RULES)
    return merge_facility_history(spark, FeedTables(spark, source_dir).air_actions, wh)


def merge_newest_snapshot(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the facility history without the newest air snapshot, then merge that in.

    Returns the merged history with what the merge did to each version:
    opened, closed or kept. Merging the newest or an earlier snapshot again
    must change nothing; the job fails if it does.
    """
    air = FeedTables(spark, source_dir).air_actions
    wh = _warehouse(spark, "facility_history_merge", warehouse_dir, DEFAULT_RULES)
    newest = air.agg(F.max("fetch_id")).scalar()
    before = materialize(merge_facility_history(spark, air.where(F.col("fetch_id") < newest), wh))
    after = merge_facility_history(spark, air.where(F.col("fetch_id") == newest), wh)
    earlier = air.where(F.col("fetch_id") < newest).agg(F.max("fetch_id")).scalar()
    with _no_new_version(wh, "facility_history"):
        for again in (newest, earlier):
            merge_facility_history(spark, air.where(F.col("fetch_id") == again), wh)
    known = before.select("ai", "version", F.col("is_current").alias("_was_current"))
    change = (F.when(F.col("_was_current").isNull(), "opened")
              .when(F.col("_was_current") & ~F.col("is_current"), "closed").otherwise("kept"))
    return after.join(known, ["ai", "version"], "left").select(*after.columns, change.alias("change"))


def largest_snapshot(feed: DataFrame) -> int | None:
    """The fetch_id with the most records, copies counted once; of equals the smallest."""
    sizes = feed.select(*LANDING_ORDER).distinct().groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"))
    return sizes.agg(F.max_by("fetch_id", F.struct("records", -F.col("fetch_id")))).first()[0]


def _retract_air(air: DataFrame, fetch_id: int | None, wh: Warehouse) -> DataFrame:
    """Replace the stored facts of a snapshot by the next records of their facilities; returns what became of them."""
    key = "ai_combined"
    gone = materialize(wh.stored("air").where(F.col("fetch_id") == F.lit(fetch_id)).select(key))
    others = air.where(F.col("fetch_id") != F.lit(fetch_id)).join(
        broadcast_if_small(gone), tx.facility_key("ai", "facility_name") == F.col(key), "left_semi")
    successors = stage_facts("air", air_rows(others, wh.lookup(), wh.rules, keep_order=True), wh.read("counties"))
    wh.retract_facts("air", fetch_id, successors)
    effect = F.when(F.col("fetch_id").isNull(), "removed").otherwise("replaced")
    return gone.join(successors, key, "left").select(
        key, effect.alias("effect"), "fetch_id", *[c for c in AIR_COLUMNS if c != key])


def retract_air_snapshot(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         fetch_id: int | None = None) -> DataFrame:
    """Take a faulty air snapshot, by default the largest, back out of the loaded warehouse.

    Every fact that it brought gives way to the facility's first record in
    the other snapshots, or goes if there is none; the counties keep their
    ids. The stored report follows. Returns one row per such fact with what
    is stored now. Retracting the snapshot again must change nothing; the job
    fails if it does. Remove the snapshot from the source folder as well, or
    the next load brings its records back.
    """
    t = FeedTables(spark, source_dir)
    wh = _warehouse(spark, "retract_snapshot", warehouse_dir, DEFAULT_RULES)
    if not wh.exists("air"):
        reports.refresh(spark, t, wh)
    if fetch_id is None:
        fetch_id = largest_snapshot(t.air_actions)
    changes = _retract_air(t.air_actions, fetch_id, wh)
    reports.materialize_report(wh)
    with _no_new_version(wh, "air"):
        _retract_air(t.air_actions, fetch_id, wh)
    return changes


def apply_wage_revisions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply the landed wage files to the stored wages, which begin as the wage sheet; returns how each was revised."""
    t = FeedTables(spark, source_dir)
    wh = _warehouse(spark, "wage_revisions", warehouse_dir, DEFAULT_RULES)
    stored = wh.read("sheet_wages") if wh.exists("sheet_wages") else long_wages(t.wage_sheet)
    revised = materialize(revise(stored, landed_revisions(t.landed_files)))
    wh.replace("sheet_wages", revised.select("year", "jurisdiction", "wage"))
    return revised


def store_facility_register(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the register of all regulated facilities and read it back."""
    t = FeedTables(spark, source_dir)
    wh = _warehouse(spark, "facility_register", warehouse_dir, DEFAULT_RULES)
    wh.replace("facility_register", facility_register(t.air_actions, t.water_actions, wh.rules))
    return wh.read("facility_register")


def clean_feed_files(spark: SparkSession, source_dir: str, feed: str, output_dir: str | None = None) -> DataFrame:
    """Clean every landed record of ``feed`` ('air' or 'water') and write them as CSV with a header."""
    clean = {"air": cleaning.clean_air_feed, "water": cleaning.clean_water_feed}[feed](spark, source_dir)
    write_csv(clean, output_dir or run_folder(spark, f"clean_{feed}_feed"))
    return clean


def write_clean_air(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed air record, cleaned and written as CSV."""
    return clean_feed_files(spark, source_dir, "air")


def write_clean_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed water record, cleaned and written as CSV."""
    return clean_feed_files(spark, source_dir, "water")


def clean_landed_water_files(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the water records of the landing zone's JSON files and write them as CSV.

    Files that are not one JSON array of objects go to quarantine beside it.
    """
    landed = FeedTables(spark, source_dir).landed_files
    folder = output_dir or run_folder(spark, "clean_landed_water")
    records = landing.water_records(landed).withColumnsRenamed({"file_id": "fetch_id", "position": "pos"})
    clean = cleaning.clean_water(records).withColumnsRenamed({"fetch_id": "file_id", "pos": "position"})
    write_csv(clean, f"{folder}/clean")
    landing.quarantine(landed, "water_enforcement").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return clean


def _load_table(spark: SparkSession, source_dir: str, name: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the dimension, then what ``name`` needs, and read that table back."""
    wh = _warehouse(spark, f"load_{name}", warehouse_dir, DEFAULT_RULES)
    tables = FeedTables(spark, source_dir)
    counties = wh.load_counties(tables)
    if name in ("air", "water"):
        wh.load_fact_table(name, tables, counties, wh.lookup())
    else:
        wh.load_wages(tables, wh.lookup())
    return wh.read(name)


def load_air(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the air facts, adding only new facilities, and read them back."""
    return _load_table(spark, source_dir, "air", warehouse_dir)


def load_water(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the water facts, adding only new facilities, and read them back."""
    return _load_table(spark, source_dir, "water", warehouse_dir)


def load_state_wages(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the statewide wages, adding only new years, and read them back."""
    return _load_table(spark, source_dir, "state_wages", warehouse_dir)


def load_county_wages(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the county wages, adding only new counties and years, and read them back."""
    return _load_table(spark, source_dir, "county_wages", warehouse_dir)


def land_feed_snapshots(spark: SparkSession, source_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land what every successful fetch returned, by feed and fetch."""
    t = FeedTables(spark, source_dir)
    return land_pages(t.fetch_pages, t.fetch_log, landing_dir or run_folder(spark, "feed_snapshots"))


def load_fetched_feeds(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The daily job in one run: land what both feeds returned, clean it, load it, rebuild the overview."""
    wh = _warehouse(spark, "load_fetched_feeds", warehouse_dir, DEFAULT_RULES)
    tables = SnapshotTables(land_feed_snapshots(spark, source_dir, f"{wh.root}/landing"), FeedTables(spark, source_dir).wage_sheet)
    return _clean_and_refresh(spark, tables, wh)


def _clean_and_refresh(spark: SparkSession, tables: RawTables | SnapshotTables, wh: Warehouse) -> DataFrame:
    """Write the cleaned records of both feeds as CSV, load the warehouse and rebuild the overview."""
    write_csv(cleaning.clean_air(tables.air_actions), f"{wh.root}/clean/air")
    write_csv(cleaning.clean_water(tables.water_actions), f"{wh.root}/clean/water")
    return reports.refresh(spark, tables, wh)


def load_raw_folder(spark: SparkSession, folder: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse from all feed and wage files anywhere below ``folder``; returns the stored overview.

    Files that hold no records are listed in ``quarantine`` below the
    warehouse folder. Running the job again changes nothing.
    """
    wh = _warehouse(spark, "load_raw_folder", warehouse_dir, DEFAULT_RULES)
    files = RawFolder(spark, folder)
    files.quarantine().write.mode("overwrite").parquet(f"{wh.root}/quarantine")
    air, water = (files.store_records(feed, f"{wh.root}/landing/{feed}") for feed in ("air_enforcement", "water_enforcement"))
    return _clean_and_refresh(spark, RawTables(air, water, materialize(files.wage_sheet())), wh)


def fetch_and_load_feeds(spark: SparkSession, addresses: DataFrame, wage_sheet: DataFrame,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Request all ``addresses``, land the answers, load the warehouse and rebuild the overview in one run.

    ``addresses`` has fetch_id, feed, page_id and url; a fetch may have
    several pages, or none with a null url. Returns one row per fetch:

    * ``outcome``: landed; quarantined if an answer was unusable; failed if an address gave none
    * ``records``: records landed
    * ``new_facts``: facts of the stored table that this fetch was the first to bring
    """
    wh = _warehouse(spark, "fetch_and_load_feeds", warehouse_dir, DEFAULT_RULES)
    # Stored, so that every address is requested once.
    answers = materialize(request_feeds(spark, addresses))
    fetches = materialize(answers.groupBy("fetch_id", "feed").agg(
        F.when(F.min(F.coalesce(F.col("status") == 200, F.lit(False))), 200).alias("status")))
    snapshots = land_pages(answers.select("page_id", "fetch_id", "body"), fetches, f"{wh.root}/landing")
    _clean_and_refresh(spark, SnapshotTables(snapshots, wage_sheet.where("wage is not null")), wh)
    landed = snapshots.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"))
    facts = reduce(DataFrame.unionByName, [wh.stored(name).select("fetch_id") for name in FACT_TABLES])
    facts = facts.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("new_facts"))
    unusable = spark.read.parquet(f"{wh.root}/landing/quarantine").select("fetch_id", F.lit(True).alias("_unusable"))
    outcome = F.when(F.col("status").isNull(), "failed").when(F.col("_unusable"), "quarantined").otherwise("landed")
    return fetches.join(landed, "fetch_id", "left").join(facts, "fetch_id", "left").join(unusable, "fetch_id", "left").select(
        "feed", "fetch_id", outcome.alias("outcome"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "new_facts")])
