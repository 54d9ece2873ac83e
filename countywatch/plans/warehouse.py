"""The star-schema warehouse: county dimension, event facts and wages.

Tables (all Parquet):

* ``counties``      county_id, county_name, state
* ``state_wages``   year, wage_that_year, date_created
* ``county_wages``  wage_for_county, year, county_id
* ``air``           one row per facility key (ai_combined), first landed record wins
* ``water``         one row per facility key, first landed record wins
* ``overview``      the stored overview report
* ``fact_totals``   facts per feed, county id and year, from which the report is made

``build_frames`` computes every table from the raw feeds without writing;
``Warehouse`` stores them idempotently: the dimension keeps its ids and only
appends new names, facts and wages only append keys that are not yet stored,
and the report is replaced as a whole. Readers see all of it change at once,
with the next release.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countywatch.functions import text as tx
from countywatch.operators.dedup import first_per_key
from countywatch.operators.joins import broadcast_if_small, materialize
from countywatch.operators.keys import number_rows, only_new_keys, resolve
from countywatch.plans.cleaning import clean_air, clean_water
from countywatch.sources.store import complete_versions, current_version, live_shards, next_version, places_condition
from countywatch.sources.tables import FeedTables

LANDING_ORDER = ("fetch_id", "pos")

AIR_COLUMNS = ["ai_combined", "achieved_date", "action_description", "address", "city",
               "zip_code", "county_id", "documents"]
WATER_COLUMNS = ["ai_combined", "upload_id", "address", "city", "program", "enforcement_action",
                 "enforcement_number", "zip_code", "county_id", "enforcement_action_issued",
                 "case_closed", "media"]


def _fact_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.IntegerType() if c in ("zip_code", "county_id") else T.StringType())
                         for c in columns])


FACT_TABLES = ("air", "water")
FACT_SHARDS = 16   # by facility key; a stored warehouse keeps the number that it began with
POSITION = [T.StructField(c, T.LongType()) for c in LANDING_ORDER]
AIR_TABLE = _fact_schema(AIR_COLUMNS)
WATER_TABLE = _fact_schema(WATER_COLUMNS)
TABLE_SCHEMAS = {
    "counties": T.StructType([T.StructField("county_id", T.IntegerType()),
                              T.StructField("county_name", T.StringType()),
                              T.StructField("state", T.StringType())]),
    "state_wages": T.StructType([T.StructField("year", T.IntegerType()),
                                 T.StructField("wage_that_year", T.IntegerType()),
                                 T.StructField("date_created", T.StringType())]),
    "county_wages": T.StructType([T.StructField("wage_for_county", T.IntegerType()),
                                  T.StructField("year", T.IntegerType()),
                                  T.StructField("county_id", T.IntegerType())]),
    "air": AIR_TABLE,
    "water": WATER_TABLE,
    "overview": T.StructType([T.StructField("county", T.StringType()), T.StructField("year", T.IntegerType()),
                              T.StructField("total_enforcements", T.IntegerType()),
                              T.StructField("average_wage", T.DoubleType())]),
}


@dataclass(frozen=True)
class Rules:
    """Matching and loading rules of a state's feeds.

    The defaults are the corrected rules. ``ORIGINAL_RULES`` below keeps the
    original pipeline's behaviour for comparison.
    """

    state_code: str = "EL"
    statewide_column: str = "ELMORA"
    outside_marker: str = "Outside of Elmora"
    county_word: str = "County"
    key_drop_words: tuple[str, ...] = ("county",)
    # Original pipeline: the dimension skipped the sheet's last column ...
    skip_last_jurisdiction: bool = False
    # ... county wages only came from columns whose name contains this text ...
    wage_columns_containing: str | None = None
    # ... the county wage key was the wage amount ...
    county_wage_key: tuple[str, ...] = ("county_id", "year")
    # ... and water counties were looked up as typed, without the key rule.
    normalize_water_county: bool = True

    def county_key(self, c) -> "F.Column":
        return tx.county_key(c, self.key_drop_words)


DEFAULT_RULES = Rules()
ORIGINAL_RULES = Rules(key_drop_words=("county", "city"), skip_last_jurisdiction=True,
                        wage_columns_containing="County", county_wage_key=("wage_for_county",))


# ---------------------------------------------------------------- dimension

def jurisdictions(wage_sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sheet columns other than the statewide one (``jurisdiction`` column)."""
    j = wage_sheet.select("jurisdiction").where(F.col("jurisdiction") != rules.statewide_column)
    if rules.skip_last_jurisdiction:
        last = j.agg(F.max("jurisdiction")).scalar()
        j = j.where(F.col("jurisdiction") != last)
    return j


def county_names(air: DataFrame, water: DataFrame, wage_sheet: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct county names: raw feed spellings plus sheet display names."""
    feed = (air.select(F.col("county").alias("county_name"))
            .unionByName(water.select(F.col("county").alias("county_name")))
            .where(F.col("county_name").isNotNull()))
    sheet = jurisdictions(wage_sheet, rules).select(
        tx.jurisdiction_name("jurisdiction", rules.county_word).alias("county_name"))
    return feed.unionByName(sheet).distinct()


def build_county_dim(air: DataFrame, water: DataFrame, wage_sheet: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """county_id 1..N over names in binary order, with the state flag."""
    names = county_names(air, water, wage_sheet, rules)
    return with_state(number_rows(names, "county_name", "county_id"), rules)


def with_state(dim: DataFrame, rules: Rules) -> DataFrame:
    return dim.select(F.col("county_id").cast("int"), "county_name",
                      tx.state_flag("county_name", rules.outside_marker, rules.state_code).alias("state"))


def county_lookup(counties: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """county key -> county_id of the last name, in binary order, with that key.

    A fresh load numbers the names in that order and a later load appends
    new ones, so choosing by name gives both the same county.
    """
    return (counties.select(rules.county_key(F.col("county_name")).alias("_lookup_key"), "county_id", "county_name")
            .where(F.col("_lookup_key").isNotNull())
            .groupBy("_lookup_key").agg(F.max_by("county_id", "county_name").alias("county_id")))


def current_ids(counties: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(county_id, _current): every id with the one that its county goes by now."""
    lookup = county_lookup(counties, rules).withColumnRenamed("county_id", "_current")
    return (counties.select("county_id", rules.county_key(F.col("county_name")).alias("_lookup_key"))
            .join(lookup, "_lookup_key").select("county_id", "_current"))


# ---------------------------------------------------------------- facts

# Source column of each fact column; county_id is resolved from county.
AIR_SOURCES = {"achieved_date": "achieved_date", "action_description": "action_description",
               "address": "addressinfo", "city": "city", "zip_code": "zip", "county_id": "county",
               "documents": "documents"}
WATER_SOURCES = {"upload_id": "upload_id", "address": "address", "city": "city", "program": "program",
                 "enforcement_action": "enforcement_action", "enforcement_number": "enforcement_action_no",
                 "zip_code": "zip", "county_id": "county", "enforcement_action_issued": "enforcement_action_issued",
                 "case_closed": "case_closed", "media": "media"}


def _load_facts(cleaned: DataFrame, lookup: DataFrame, rules: Rules, sources: dict[str, str],
                columns: list[str], normalize: bool = True, keep_order: bool = False) -> DataFrame:
    """First landed row per ai_combined, county resolved, ``columns`` kept.

    Only the source fields that ``columns`` need ride along in the first-row
    aggregate, so a report that needs two columns does not carry eight.
    ``keep_order`` also returns the chosen row's ``fetch_id`` and ``pos``.
    """
    wanted = [c for c in columns if c != "ai_combined"]
    payload = list(dict.fromkeys(sources[c] for c in wanted))
    if keep_order:
        payload += list(LANDING_ORDER)
    first = first_per_key(cleaned, ["ai_combined"], LANDING_ORDER, payload)
    if "county_id" in wanted:
        probe = rules.county_key(F.col("county")) if normalize else F.col("county")
        first = resolve(first, probe, lookup, "county_id")
    out = []
    for c in columns:
        if c == "ai_combined":
            out.append(F.col(c))
        elif c == "county_id":
            out.append(F.col("county_id").cast("int"))
        else:
            out.append(F.col(sources[c]).alias(c))
    if keep_order:
        out += [F.col(c) for c in LANDING_ORDER]
    return first.select(*out)


def load_air(air: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES,
             columns: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """Air fact rows: first landed record per ai_combined, county resolved."""
    return _load_facts(clean_air(air), lookup, rules, AIR_SOURCES, columns or AIR_COLUMNS,
                       keep_order=keep_order)


def load_water(water: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES,
               columns: list[str] | None = None, keep_order: bool = False) -> DataFrame:
    """Water fact rows: first landed record per ai_combined, county resolved."""
    return _load_facts(clean_water(water), lookup, rules, WATER_SOURCES, columns or WATER_COLUMNS,
                       normalize=rules.normalize_water_county, keep_order=keep_order)


# ---------------------------------------------------------------- wages

def _strict_wage(name: str) -> "F.Column":
    """Wage as int; a null wage or junk text fails the job at run time."""
    return F.when(F.col(name).isNull(), F.raise_error(F.lit("wage is null")).cast("int")).otherwise(
        tx.grouped_int(name, strict=True))


def _wage_places(wage_sheet: DataFrame) -> list[str]:
    """Columns that tell where a wage was published, if the sheet was put together from files."""
    return [c for c in ("file_id", "line") if c in wage_sheet.columns]


def load_state_wages(wage_sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statewide wage per year from the statewide sheet column; of several, the one published first."""
    places = _wage_places(wage_sheet)
    rows = wage_sheet.where(F.col("jurisdiction") == rules.statewide_column).select(
        F.col("year").cast("int").alias("year"),
        _strict_wage("wage").alias("wage_that_year"),
        "date_created", *places)
    return first_per_key(rows, ["year"], [*places, "wage_that_year", "date_created"],
                         ["wage_that_year", "date_created"])


def load_county_wages(wage_sheet: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wage per county and year; sheet columns with no county match are dropped, and of several wages the first stays."""
    places = _wage_places(wage_sheet)
    cands = wage_sheet.where(F.col("jurisdiction") != rules.statewide_column)
    if rules.wage_columns_containing:
        cands = cands.where(F.col("jurisdiction").contains(rules.wage_columns_containing))
    cands = cands.select(
        _strict_wage("wage").alias("wage_for_county"),
        F.col("year").cast("int").alias("year"),
        "jurisdiction", *places)
    key = rules.county_key(tx.jurisdiction_name("jurisdiction", rules.county_word))
    resolved = resolve(cands, key, lookup, "county_id", required=True)
    keys = list(rules.county_wage_key)
    order = places + [c for c in ("jurisdiction", "year") if c not in keys]
    values = [c for c in ("wage_for_county", "year", "county_id", "jurisdiction") if c not in keys]
    first = first_per_key(resolved, keys, order, values)
    return first.select("wage_for_county", "year", F.col("county_id").cast("int"))


# ---------------------------------------------------------------- frames

@dataclass
class WarehouseFrames:
    """The warehouse tables as DataFrames (computed or read back)."""

    counties: DataFrame
    state_wages: DataFrame
    county_wages: DataFrame
    air: DataFrame
    water: DataFrame
    rules: Rules = field(default=DEFAULT_RULES)


def build_frames(tables: FeedTables, rules: Rules = DEFAULT_RULES,
                 air_columns: list[str] | None = None, water_columns: list[str] | None = None) -> WarehouseFrames:
    """All warehouse tables computed from the raw feeds, nothing written.

    The numbered dimension is checkpointed, so every branch of a report
    reads the same small stored frame instead of re-running the numbering;
    its lookup is broadcast after a row-count check. ``air_columns`` and
    ``water_columns`` narrow the fact tables to what a report reads.
    """
    counties = materialize(build_county_dim(tables.air_actions, tables.water_actions,
                                            tables.wage_sheet, rules))
    lookup = broadcast_if_small(materialize(county_lookup(counties, rules)))
    return WarehouseFrames(
        counties=counties,
        state_wages=load_state_wages(tables.wage_sheet, rules),
        county_wages=load_county_wages(tables.wage_sheet, lookup, rules),
        air=load_air(tables.air_actions, lookup, rules, air_columns),
        water=load_water(tables.water_actions, lookup, rules, water_columns),
        rules=rules,
    )


# ---------------------------------------------------------------- constraints

def _count_rules(df: DataFrame, conditions: dict) -> DataFrame:
    """(rule, violations) for several row conditions in one pass over ``df``."""
    wide = df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in conditions.items()])
    return wide.unpivot([], list(conditions), "rule", "violations")


def _too_long(columns: list[str], limit: int):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
    return cond


def _repeats(name: str, df: DataFrame, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("rule"), F.col("violations").cast("long"))


def _missing_fk(name: str, df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
    missing = keys.join(parent.select(F.col(parent_col).alias("_k")), "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("rule"), F.col("violations").cast("long"))


AIR_TEXT = ["ai_combined", "achieved_date", "action_description", "address", "documents"]
WATER_TEXT = ["ai_combined", "upload_id", "address", "city", "program", "enforcement_action",
              "enforcement_number", "enforcement_action_issued", "case_closed", "media"]


def dimension_rules(counties: DataFrame, rules: Rules = DEFAULT_RULES) -> list[DataFrame]:
    return [_count_rules(counties, {
        "county_name_length": F.length("county_name") > 50,
        "state_enum": ~F.coalesce(F.col("state").isin(rules.state_code, "N/A"), F.lit(False)),
    })]


def fact_row_rules(name: str) -> dict[str, Column]:
    """What makes a row of the fact table ``name`` wrong, by rule."""
    if name == "air":
        return {"air_city_length": F.coalesce(F.length("city") > 50, F.lit(False)),
                "air_text_length": _too_long(AIR_TEXT, 255)}
    return {"water_text_length": _too_long(WATER_TEXT, 255)}


def fact_rules(name: str, facts: DataFrame, counties: DataFrame) -> list[DataFrame]:
    return [_count_rules(facts, fact_row_rules(name)),
            _missing_fk(f"{name}_fk", facts, "county_id", counties, "county_id")]


def wage_rules(county_wages: DataFrame, state_wages: DataFrame) -> list[DataFrame]:
    return [_missing_fk("wage_fk", county_wages, "year", state_wages, "year")]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def constraint_report(tables: FeedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Violations per declared rule, every rule listed even when 0.

    Key-repeat rules count rows beyond the first per facility key before
    deduplication; the others check the tables as they would be written.
    """
    frames = build_frames(tables, rules)
    frames = replace(frames, air=materialize(frames.air), water=materialize(frames.water),
                     county_wages=materialize(frames.county_wages))
    air_keys = clean_air(tables.air_actions).select("ai_combined")
    water_keys = clean_water(tables.water_actions).select("ai_combined")
    return _union(
        dimension_rules(frames.counties, rules)
        + fact_rules("air", frames.air, frames.counties)
        + fact_rules("water", frames.water, frames.counties)
        + wage_rules(frames.county_wages, frames.state_wages)
        + [_repeats("air_key_repeat", air_keys, "ai_combined"),
           _repeats("water_key_repeat", water_keys, "ai_combined")])


class ConstraintViolation(ValueError):
    """Raised before a table is written when its rules show violations."""


def _stop_on(violations: dict[str, int], table: str) -> None:
    bad = [f"{rule}={n}" for rule, n in violations.items() if n]
    if bad:
        raise ConstraintViolation(f"{table}: " + ", ".join(bad))


def enforce(checks: list[DataFrame], table: str) -> None:
    """Raise ``ConstraintViolation`` when any rule has violations."""
    _stop_on({r["rule"]: r["violations"] for r in _union(checks).collect()}, table)


def stage_facts(name: str, facts: DataFrame, counties: DataFrame) -> DataFrame:
    """Store fact rows for the steps before their table is written; raise if any breaks a rule.

    Rules on single rows are counted while the rows are stored, so only the
    county ids are read again.
    """
    seen = Observation()
    staged = materialize(facts.observe(seen, *[F.count_if(wrong).alias(rule) for rule, wrong in fact_row_rules(name).items()]))
    _stop_on(seen.get, name)
    enforce([_missing_fk(f"{name}_fk", staged, "county_id", counties, "county_id")], name)
    return staged


# ---------------------------------------------------------------- stored warehouse

def _stored_schema(name: str) -> T.StructType:
    """Columns of a fact table's files and of their folders."""
    return T.StructType([*TABLE_SCHEMAS[name].fields, *POSITION,
                         T.StructField("version", T.StringType()), T.StructField("shard", T.IntegerType())])


def _shard() -> Column:
    return F.pmod(F.xxhash64("ai_combined"), F.lit(FACT_SHARDS)).cast("int").alias("shard")


class Warehouse:
    """Warehouse tables stored as Parquet folders below ``root``.

    ``root`` must be a folder every executor can reach (HDFS, object store
    or a shared mount). Tables are replaced by switching to a new version
    (see :mod:`countywatch.sources.store`), so a write that stops midway
    leaves the previous content in place. Fact tables also store the landing
    position of every row, which decides between a stored and a new row of
    the same facility; ``read`` leaves it out. They are dealt into shards by
    facility, so a late snapshot rewrites only the shards that it changes.

    A release names one version of every table. Loads write beside it, and
    ``publish`` switches readers to the new facts, wages and report together;
    a load that stops anywhere before leaves the last release as it was.
    ``versions`` opens the warehouse at the given versions, for reading only.
    """

    TABLES = ("counties", "state_wages", "county_wages", "air", "water", "overview")

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                 versions: dict[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self.versions = versions

    def _up_to(self, name: str) -> int | None:
        return None if self.versions is None else self.versions.get(name, 0)

    def _new_version(self, name: str, replaces: Iterable[int] | None = None) -> str:
        if self.versions is not None:
            raise ValueError("a warehouse opened at given versions can only be read")
        return next_version(self.spark, f"{self.root}/{name}", replaces)

    # -- releases ----------------------------------------------------------

    def as_of_now(self) -> Warehouse:
        """The warehouse as it is now, whatever is written later."""
        versions = {}
        for name in (*self.TABLES, "fact_totals"):
            complete = complete_versions(self.spark, f"{self.root}/{name}", self._up_to(name))
            if complete:
                versions[name] = complete[-1].number
        return Warehouse(self.spark, self.root, self.rules, versions)

    def released(self) -> Warehouse | None:
        """The warehouse as last published, None before the first time."""
        path = current_version(self.spark, f"{self.root}/release")
        if path is None:
            return None
        rows = self.spark.read.schema("name string, version int").parquet(path).collect()
        return Warehouse(self.spark, self.root, self.rules, {r["name"]: r["version"] for r in rows})

    def publish(self, tables: Warehouse) -> None:
        """Make ``tables``, the warehouse at some versions, the one that readers see."""
        rows = self.spark.createDataFrame(list(tables.versions.items()), "name string, version int")
        rows.coalesce(1).write.parquet(self._new_version("release"))

    # -- tables ------------------------------------------------------------

    def path(self, name: str) -> str:
        """Folder of the table's current version, or of its first one to come."""
        folder = f"{self.root}/{name}"
        return current_version(self.spark, folder, self._up_to(name)) or next_version(self.spark, folder)

    def exists(self, name: str) -> bool:
        return current_version(self.spark, f"{self.root}/{name}", self._up_to(name)) is not None

    def stored(self, name: str) -> DataFrame:
        """The table as stored, facts with their landing position."""
        if name in FACT_TABLES:
            return self.stored_facts(name, range(FACT_SHARDS))
        return self.spark.read.parquet(self.path(name))

    def fact_places(self, name: str, shards: Iterable[int] = range(FACT_SHARDS)) -> set[tuple[str, int]]:
        """(version, shard) of all folders that hold the current rows of ``shards``."""
        return live_shards(self.spark, f"{self.root}/{name}", shards, self._up_to(name))

    def stored_facts(self, name: str, shards: Iterable[int]) -> DataFrame:
        """Stored rows of some shards of a fact table; the files of others are not read."""
        return self.facts_at(name, self.fact_places(name, shards))

    def facts_at(self, name: str, places: set[tuple[str, int]]) -> DataFrame:
        """The rows that lie in ``places``, in one scan."""
        folder, schema = f"{self.root}/{name}", _stored_schema(name)
        if not places:
            return self.spark.createDataFrame([], schema).drop("version", "shard")
        paths = [f"{folder}/version={version}" for version in sorted({v for v, _ in places})]
        return (self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
                .where(places_condition(places)).drop("version", "shard"))

    def append_facts(self, name: str, rows: DataFrame) -> None:
        """Add fact rows whose facilities are not stored yet, as a version of their own."""
        if not self.exists(name):
            self._write_facts(rows, self._new_version(name))
        elif not rows.isEmpty():
            self._write_facts(rows, self._new_version(name, []))

    @staticmethod
    def _write_facts(rows: DataFrame, path: str) -> None:
        rows.withColumn("shard", _shard()).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

    def read(self, name: str) -> DataFrame:
        rows = self.stored(name)
        return rows.drop(*LANDING_ORDER) if name in FACT_TABLES else rows

    def append_new(self, name: str, rows: DataFrame, keys: list[str], stored: DataFrame | None = None) -> None:
        """Add rows whose key is not stored yet to a small table; a replay writes nothing."""
        if self.exists(name):
            rows = only_new_keys(rows, stored if stored is not None else self.stored(name), keys)
        self.extend(name, rows)

    def extend(self, name: str, rows: DataFrame) -> None:
        """Write a small table anew with ``rows`` added, unless there are none."""
        if not self.exists(name):
            self.replace(name, rows)
            return
        rows = materialize(rows)
        if not rows.isEmpty():
            self.replace(name, self.stored(name).unionByName(rows))

    def fold_facts(self, name: str, rows: DataFrame) -> None:
        """Fold fact rows with their landing position into the table ``name``.

        New facility keys are appended. A key whose stored row landed after
        the new one (its snapshot came late) gets the new row, and the shards
        of such keys a new version. Either way one write decides, and folding
        the same rows again changes nothing.
        """
        key = "ai_combined"
        if not self.exists(name) or self.stored(name).isEmpty():
            self.append_facts(name, rows)
            return
        stored = self.stored(name)
        # The stored keys outgrow any batch: join them by a shuffle, not with a copy on every executor.
        known = stored.select(key, F.struct(*LANDING_ORDER).alias("_stored_at")).hint("merge")
        joined = materialize(rows.join(known, key, "left"))
        new = joined.where(F.col("_stored_at").isNull()).drop("_stored_at")
        earlier = joined.where(F.struct(*LANDING_ORDER) < F.col("_stored_at")).drop("_stored_at")
        late = [r[0] for r in earlier.select(_shard()).distinct().collect()]
        if late:
            rest = self.stored_facts(name, late).join(earlier.select(key), key, "left_anti")
            self._write_facts(rest.unionByName(earlier).unionByName(new),
                              self._new_version(name, late))
        else:
            self.append_facts(name, new)

    def retract_facts(self, name: str, fetch_id: int, successors: DataFrame) -> None:
        """Take out the facts that a snapshot brought and put ``successors`` in their place.

        One write replaces the shards that hold such facts. Without any,
        nothing is written, so retracting a snapshot again changes nothing.
        """
        retracted = F.col("fetch_id").eqNullSafe(F.lit(fetch_id))
        shards = [r[0] for r in self.stored(name).where(retracted).select(_shard()).distinct().collect()]
        if shards:
            rest = self.stored_facts(name, shards).where(~retracted)
            self._write_facts(rest.unionByName(successors), self._new_version(name, shards))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table's whole content; ``rows`` may read the table itself."""
        path = self._new_version(name)
        if name in FACT_TABLES:
            self._write_facts(rows, path)
        else:
            rows.write.parquet(path)

    def create_tables(self, names: tuple[str, ...] = TABLES, replace: bool = False) -> None:
        """Create empty tables with their declared schemas.

        Existing tables are kept unless ``replace`` is set, which drops and
        recreates them empty.
        """
        for name in names:
            if replace or not self.exists(name):
                schema = T.StructType(TABLE_SCHEMAS[name].fields + (POSITION if name in FACT_TABLES else []))
                self.replace(name, self.spark.createDataFrame([], schema))

    def ensure_fact_tables(self) -> None:
        """Create empty fact tables where none are stored yet, so reports can
        run before the first facts arrive."""
        self.create_tables(("air", "water"))

    def register(self, database: str) -> None:
        """Expose the released tables, or the stored ones before any release, in
        the session catalog as ``database.<table>`` so they can be queried with SQL.

        A fact table is a view of those folders of ``<table>_versions`` that are current.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        tables = self.released() or self
        for name in filter(tables.exists, self.TABLES):
            facts = name in FACT_TABLES
            table = f"{name}_versions" if facts else name
            path = f"{self.root}/{name}" if facts else tables.path(name)
            if self.spark.catalog.tableExists(f"{database}.{table}"):
                self.spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"`{database}`.`{table}`")
            else:
                schema = _stored_schema(name) if facts else None  # an empty one has no file to tell it
                self.spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet", schema=schema)
            if facts:
                columns = ", ".join(f.name for f in [*TABLE_SCHEMAS[name].fields, *POSITION])
                self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} "
                               f"FROM `{database}`.`{table}` WHERE {places_condition(tables.fact_places(name))}")

    def with_current_ids(self, name: str) -> DataFrame:
        """A stored table with each county under the id that it goes by now.

        A new spelling of a known county can take over its name in reports;
        rows stored before keep the id of the old spelling.
        """
        ids = broadcast_if_small(materialize(current_ids(self.read("counties"), self.rules)))
        rows = self.read(name)
        return rows.join(ids, "county_id", "left").withColumn("county_id", F.coalesce("_current", "county_id")).select(
            *rows.columns)

    def frames(self) -> WarehouseFrames:
        return WarehouseFrames(self.read("counties"), self.read("state_wages"), self.with_current_ids("county_wages"),
                               self.with_current_ids("air"), self.with_current_ids("water"), rules=self.rules)

    # -- loads -------------------------------------------------------------

    def load_counties(self, tables: FeedTables) -> DataFrame:
        """Append new county names after the stored maximum id; stored ids stay."""
        names = county_names(tables.air_actions, tables.water_actions, tables.wage_sheet, self.rules)
        if self.exists("counties"):
            stored = self.read("counties")
            names = names.join(stored.select("county_name"), "county_name", "left_anti")
            offset = F.coalesce(stored.agg(F.max("county_id")).scalar(), F.lit(0))
        else:
            offset = F.lit(0)
        new_rows = materialize(with_state(number_rows(names, "county_name", "county_id", offset), self.rules))
        enforce(dimension_rules(new_rows, self.rules), "counties")
        self.extend("counties", new_rows)
        return self.read("counties")

    def load_wages(self, tables: FeedTables, lookup: DataFrame) -> None:
        """Append statewide and county wages whose keys are not stored yet."""
        state = load_state_wages(tables.wage_sheet, self.rules)
        self.append_new("state_wages", state, ["year"])
        county = load_county_wages(tables.wage_sheet, lookup, self.rules)
        enforce(wage_rules(county, self.read("state_wages")), "county_wages")
        stored = self.with_current_ids("county_wages") if self.exists("county_wages") else None
        self.append_new("county_wages", county, list(self.rules.county_wage_key), stored)

    def load_fact_table(self, name: str, tables: FeedTables, counties: DataFrame, lookup: DataFrame) -> None:
        """Check the first record of every facility and fold them into the stored table."""
        if name == "air":
            rows = load_air(tables.air_actions, lookup, self.rules, keep_order=True)
        else:
            rows = load_water(tables.water_actions, lookup, self.rules, keep_order=True)
        self.fold_facts(name, stage_facts(name, rows, counties))

    def lookup(self) -> DataFrame:
        """The stored dimension's key lookup, broadcast after a size check."""
        return broadcast_if_small(county_lookup(self.read("counties"), self.rules))

    def load(self, tables: FeedTables) -> WarehouseFrames:
        """Load dimension, wages and facts; safe to rerun after a stop."""
        counties = self.load_counties(tables)
        lookup = self.lookup()
        self.load_wages(tables, lookup)
        for name in FACT_TABLES:
            self.load_fact_table(name, tables, counties, lookup)
        return self.frames()


# ---------------------------------------------------------------- entry points

def _frames(spark: SparkSession, source_dir: str) -> WarehouseFrames:
    return build_frames(FeedTables(spark, source_dir))


def county_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county dimension built from both feeds and the wage sheet."""
    t = FeedTables(spark, source_dir)
    return build_county_dim(t.air_actions, t.water_actions, t.wage_sheet)


def air_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The air fact table as a fresh load would write it."""
    return _frames(spark, source_dir).air


def water_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The water fact table as a fresh load would write it."""
    return _frames(spark, source_dir).water


def state_wage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statewide wage table."""
    return load_state_wages(FeedTables(spark, source_dir).wage_sheet)


def county_wage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The county wage table as a fresh load would write it."""
    return _frames(spark, source_dir).county_wages


def warehouse_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per warehouse rule for a load of ``source_dir``."""
    return constraint_report(FeedTables(spark, source_dir))
