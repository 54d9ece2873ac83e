"""Water enforcement cases: current state, durations, closures, scoring.

A case (enforcement_action_no) is carried again by later snapshots, and a
later record may fill in ``case_closed``. The current state of a case is its
last record in landing order, picked with a ``max_by`` aggregate so that a
case repeated in every snapshot still costs one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.functions import text as tx
from countywatch.operators.dedup import first_per_key, last_per_key
from countywatch.operators.joins import broadcast_if_small
from countywatch.session import run_folder
from countywatch.sources.tables import FeedTables

CASE = "enforcement_action_no"
STATE_COLUMNS = ["ai_id", "program", "enforcement_action", "enforcement_action_issued", "case_closed",
                 "media", "county", "fetch_id"]
# The last day covered by the landed snapshots; open cases are aged to it.
SNAPSHOT_SPAN_END = dt.date(2025, 9, 30)


def latest_cases(water: DataFrame) -> DataFrame:
    """One row per case number: the values of its last landed record."""
    rows = water.where(F.col(CASE).isNotNull())
    last = last_per_key(rows, [CASE], ["fetch_id", "pos"], STATE_COLUMNS)
    return last.withColumnRenamed("fetch_id", "last_fetch_id")


def merge_case_status(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into a stored case table: later records replace earlier.

    ``stored`` has the case-table columns plus ``last_fetch_id`` and
    ``last_pos``. Re-applying a snapshot that is already merged changes
    nothing, because the stored row then has the same landing position.
    """
    incoming = (snapshot.where(F.col(CASE).isNotNull())
                .select(CASE, *[c for c in STATE_COLUMNS if c != "fetch_id"],
                        F.col("fetch_id").alias("last_fetch_id"), F.col("pos").alias("last_pos")))
    both = stored.select(*incoming.columns).unionByName(incoming)
    return last_per_key(both, [CASE], ["last_fetch_id", "last_pos"],
                        [c for c in incoming.columns if c != CASE])


def snapshot_changes(water: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What merging each snapshot of ``water``, in order, does to the case table: one row per fetch_id.

    * ``inserted``: cases not stored before
    * ``updated``: stored cases of which a value changes
    * ``unchanged``: stored cases carried with the same values
    * ``stored_cases``: cases stored after the merge

    ``stored`` is the case table before the first snapshot. A snapshot's rows
    that landed no later than the stored row of their case change nothing.
    """
    values = F.struct(*[c for c in STATE_COLUMNS if c not in ("fetch_id", "county")])
    rows = last_per_key(water.where(F.col(CASE).isNotNull()), [CASE, "fetch_id"], ["pos"], STATE_COLUMNS).select(
        CASE, "fetch_id", values.alias("now"), F.lit(True).alias("_new"))
    known = F.lit(0).cast("long")
    if stored is not None:
        known = F.lit(stored.count())
        last = stored.select(CASE, F.col("last_fetch_id").alias("_last"))
        rows = rows.join(last, CASE, "left").where(F.col("_last").isNull() | (F.col("fetch_id") > F.col("_last"))).drop("_last")
        rows = rows.unionByName(stored.select(CASE, F.col("last_fetch_id").alias("fetch_id"), values.alias("now"), F.lit(False).alias("_new")))
    # A case has at most one row per snapshot here.
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy(CASE).orderBy("fetch_id"))).where("_new")
    change = (F.when(F.col("before").isNull(), "inserted").when(F.col("before").eqNullSafe(F.col("now")), "unchanged")
              .otherwise("updated"))
    counts = rows.groupBy("fetch_id").agg(*[F.count_if(change == c).alias(c) for c in ("inserted", "updated", "unchanged")])
    # One row per snapshot is left, few enough for a single ordered window.
    so_far = F.sum("inserted").over(Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, 0))
    return water.select("fetch_id").distinct().join(counts, "fetch_id", "left").fillna(0).select(
        "fetch_id", "inserted", "updated", "unchanged", (known + so_far).alias("stored_cases"))


def case_durations(latest: DataFrame) -> DataFrame:
    """Closed cases with valid issue and close dates, closed not before issue."""
    issued = tx.leading_date("enforcement_action_issued")
    closed = tx.leading_date("case_closed")
    return (latest.select("program", CASE, issued.alias("issued"), closed.alias("closed"))
            .where(F.col("issued").isNotNull() & F.col("closed").isNotNull()
                   & (F.col("closed") >= F.col("issued")))
            .withColumn("days", F.datediff("closed", "issued")))


def duration_stats(latest: DataFrame) -> DataFrame:
    """Exact min, max, mean and median days to closure per program.

    The median is Spark's exact percentile, which keeps a count per distinct
    value, so its memory is bounded by the number of distinct durations.
    """
    return case_durations(latest).groupBy("program").agg(
        F.count(F.lit(1)).cast("long").alias("cases"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"))


def duration_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to closure per program.

    ``percentile_approx`` returns observed values whose rank is within
    ``cases / accuracy`` of the exact rank; the sketch is merged across
    partitions, so a large program never gathers its values in one task.
    """
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return case_durations(latest).groupBy("program").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), q.alias("q")).select(
        "program", "cases", F.col("q")[0].cast("double").alias("p50_days"),
        F.col("q")[1].cast("double").alias("p90_days"))


def open_cases(latest: DataFrame, as_of: dt.date = SNAPSHOT_SPAN_END) -> DataFrame:
    issued = tx.leading_date("enforcement_action_issued")
    return latest.where(F.col("case_closed").isNull()).select(
        CASE, "ai_id", "program", "enforcement_action_issued",
        F.datediff(F.lit(as_of), issued).cast("int").alias("days_open"))


def program_media(latest: DataFrame) -> DataFrame:
    return latest.groupBy(F.coalesce("program", F.lit("unknown")).alias("program"),
                          F.coalesce("media", F.lit("unknown")).alias("media")).agg(
        F.count(F.lit(1)).cast("long").alias("cases"))


def closures(water: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """First time each case is seen closed after having been landed open.

    Two aggregations and one join instead of a per-case window: first the
    first record and the first open record per case, then the first closed
    record after that open one. The join on the case number is a shuffle
    join that adaptive execution splits when one case is very frequent.
    """
    rows = water.where(F.col(CASE).isNotNull()).select(CASE, "fetch_id", "pos", "case_closed")
    order = F.struct("fetch_id", "pos")
    firsts = rows.groupBy(CASE).agg(
        F.min(order).alias("first"),
        F.min(F.when(F.col("case_closed").isNull(), order)).alias("open"))
    opened = firsts.where(F.col("open").isNotNull())
    after = (rows.where(F.col("case_closed").isNotNull())
             .join(opened, CASE)
             .where(order > F.col("open")))
    closed = first_per_key(after.select(CASE, "fetch_id", "pos", "case_closed", F.col("first.fetch_id").alias("opened")),
                           [CASE], ["fetch_id", "pos"], ["fetch_id", "case_closed", "opened"])
    requested = broadcast_if_small(fetch_log.select(F.col("fetch_id"), F.col("requested_at").alias("closed_seen_at")))
    return closed.join(requested, "fetch_id", "left").select(
        CASE, F.col("opened").alias("opened_fetch_id"), F.col("fetch_id").alias("closed_fetch_id"),
        "case_closed", "closed_seen_at")


def cases_by_program_year(latest: DataFrame) -> DataFrame:
    """Cases per program and issue year, split into closed and still open."""
    return latest.groupBy(F.coalesce("program", F.lit("unknown")).alias("program"),
                          tx.leading_year("enforcement_action_issued").alias("issue_year")).agg(
        F.count(F.lit(1)).cast("long").alias("cases"),
        F.count("case_closed").cast("long").alias("closed"),
        F.count_if(F.col("case_closed").isNull()).cast("long").alias("open"))


# ---------------------------------------------------------------- entry points

def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_cases(FeedTables(spark, source_dir).water_actions)


def upsert_water_case_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per water case after merging all snapshots in order."""
    return _latest(spark, source_dir).select(
        CASE, "ai_id", "program", "enforcement_action", "enforcement_action_issued", "case_closed",
        "media", "last_fetch_id")


def open_water_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water cases still open in their latest record, and for how long."""
    return open_cases(_latest(spark, source_dir))


def water_case_duration_by_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact statistics of days from issue to closure per program."""
    return duration_stats(_latest(spark, source_dir))


def approx_case_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of case duration per program."""
    return duration_quantiles(_latest(spark, source_dir))


def water_program_media_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct water cases by program and affected medium."""
    return program_media(_latest(spark, source_dir))


def water_cases_by_program_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water cases per program and issue year, closed and open, by latest state."""
    return cases_by_program_year(_latest(spark, source_dir))


def water_case_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each case was first seen closed after being landed open."""
    t = FeedTables(spark, source_dir)
    return closures(t.water_actions, t.fetch_log)


# ---------------------------------------------------------------- closure model

CLOSURE_FEATURES = ["program", "enforcement_action", "media", "county_key", "issue_month"]


def closure_examples(latest: DataFrame, within_days: int = 180) -> DataFrame:
    """Cases with a valid issue date, their features and the closure label.

    Label 1 when the case closed (valid date) within ``within_days`` of
    issue. Features never look at ``case_closed``.
    """
    issued = tx.leading_date("enforcement_action_issued")
    closed = tx.leading_date("case_closed")
    days = F.datediff(closed, issued)
    return latest.where(issued.isNotNull()).select(
        CASE, F.year(issued).alias("issue_year"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ("program", "enforcement_action", "media")],
        F.coalesce(tx.county_key("county"), F.lit("unknown")).alias("county_key"),
        F.month(issued).cast("string").alias("issue_month"),
        F.when(days.between(0, within_days), 1.0).otherwise(0.0).alias("label"))


def closure_model(train: DataFrame):
    """Fit a logistic regression on one-hot encoded categorical features.

    The model is stored and read back, which leaves its training summary
    behind. That summary holds the session, and once the session has observed
    any rows, Spark can no longer send it to the tasks that score.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    indexed = [f"{c}_idx" for c in CLOSURE_FEATURES]
    encoded = [f"{c}_vec" for c in CLOSURE_FEATURES]
    stages = [
        StringIndexer(inputCols=CLOSURE_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    path = run_folder(train.sparkSession, "closure_model")
    Pipeline(stages=stages).fit(train).save(path)
    return PipelineModel.load(path)


def score_closures(latest: DataFrame, train_years: tuple[int, int] = (2014, 2022),
                   score_year: int = 2023) -> DataFrame:
    """Probability that each case issued in ``score_year`` closes in time."""
    from pyspark.ml.functions import vector_to_array

    examples = closure_examples(latest)
    train = examples.where(F.col("issue_year").between(*train_years))
    model = closure_model(train)
    scored = model.transform(examples.where(F.col("issue_year") == score_year))
    return scored.select(CASE, vector_to_array("probability")[1].alias("probability"))


def case_closure_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score 2023 water cases for closure within 180 days, trained on 2014-2022."""
    return score_closures(_latest(spark, source_dir))
