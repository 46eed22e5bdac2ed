"""The warehouse loader: raw sources to the four star tables.

``build_warehouse`` is the one entry point.  It applies all rows of the sources
that the warehouse has not yet applied.  An empty warehouse is built in bulk:

1. judge and stage the raw rows of the three sources, in one pass over each;
2. keep the latest version of each reading;
3. aggregate per station-day, compute the indicators, write the daily table;
4. build the calendar, station and alert dimensions, keeping known keys;
5. write the fact, partitioned as the daily table is;
6. record what was loaded in the ledger.

A warehouse that already holds batches is brought up to date incrementally
(:mod:`climstar.plans.incremental`): only the station-days the new rows touch,
and the later days whose indicators they influence, are recomputed, and only the
partitions holding a changed row are rewritten.

All tables of a load become visible together, as one version of the warehouse
(:mod:`climstar.sources.store`).  A stop anywhere before that leaves the version
before it, and the next run does the load again.  With nothing new to apply the
job changes nothing; a warehouse that has read all files of its source folder
does not read them again to find that out.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.plans import cleaning, daily, dimensions, enrich, fact, staging
from climstar.session import source_key, work_root
from climstar.sources import store as st
from climstar.sources.tables import (LOCATIONS, NOTICES, NOTICES_SCHEMA, READINGS,
                                     READINGS_SCHEMA, SHEETS, SHEETS_SCHEMA, Sources,
                                     list_files, ntz_literal)

CLEAN_READINGS, DAILY = "clean_readings", "daily_station"
# Partition columns of the per-reading and per-day tables: the month
# (yyyy-MM) and a bucket of stations, so that a load that touches a few
# stations in an old month rewrites only their buckets of that month.
MONTH = "mois_partition"
BUCKET = "station_bucket"
PARTS = [MONTH, BUCKET]
BUCKETS_CONF = "spark.climstar.stationBuckets"
DIM_TEMPS, DIM_STATION, DIM_ALERTE = "dim_temps", "dim_station", "dim_alerte"
FACT = "fait_releves_climatiques"
STAR_TABLES = [DIM_TEMPS, DIM_STATION, DIM_ALERTE, FACT]
# Raw tables are partitioned by how their rows were judged and by load month.
LOAD_MONTH = "load_month"
RAW_PARTS = [cleaning.OUTCOME, LOAD_MONTH]
INPUT_FILES = "input_files"


# Part of the path of every warehouse. Raise it when the stored tables change
# in a way that this code cannot read; other changes keep the warehouse.
LAYOUT = "v2"


def warehouse_root(spark: SparkSession, source_dir: str, match: str) -> str:
    return (f"{work_root(spark)}/climstar/{LAYOUT}/"
            f"{source_key(source_dir)}-{match}")


def open_warehouse(spark: SparkSession, source_dir: str,
                   match: str = enrich.STATION_DAY) -> st.Warehouse:
    enrich.check_match(match)
    return st.Warehouse(spark, warehouse_root(spark, source_dir, match))


def load_parts(sources: Sources) -> DataFrame:
    """What each load brought: source table, load batch and load time."""
    parts = [df.select(F.lit(name).alias("source"), "batch_id", "load_ts")
             for name, df in ((READINGS, sources.readings),
                              (NOTICES, sources.notices),
                              (SHEETS, sources.sheets))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def load_batches(sources: Sources) -> DataFrame:
    """One row per load batch of the sources with its (latest) load time."""
    return (load_parts(sources).groupBy("batch_id")
            .agg(F.max("load_ts").alias("load_ts")))


# ------------------------------------------------------------------ steps


def in_loads(loads: list, applied: list) -> F.Column:
    """A predicate selecting the rows of ``loads`` but not of those ``applied``.

    There is one small row per load, so they are read on the driver; as literals
    they reach the Parquet scan.  Load times only count for a batch of which a part
    was applied before.
    """
    begun = {load.batch_id for load in applied}
    found = F.col("batch_id").isin(sorted({load.batch_id for load in loads} - begun))
    for load in loads:
        if load.batch_id in begun:
            found = found | ((F.col("batch_id") == load.batch_id)
                             & (F.col("load_ts") == ntz_literal(load.load_ts)))
    return found


@dataclass(frozen=True)
class Staged:
    """Judged raw rows of the three sources."""

    readings: DataFrame
    notices: DataFrame
    sheets: DataFrame


def stage(wh: st.Warehouse, sources: Sources) -> Staged:
    """Judge and append raw rows; return them as written.

    Rows are brought together by load before they are judged, when they are narrow.
    A month's partition then gets few files, and the loads of a single month are still
    judged by several tasks, whatever files they came in.
    """
    def put(raw: DataFrame, judge, name: str) -> DataFrame:
        judged = judge(raw.hint("rebalance", "load_ts")).withColumn(
            LOAD_MONTH, month_of(F.col("load_ts")))
        return wh.append(judged, name, RAW_PARTS, arranged=True)

    return Staged(
        put(sources.readings, cleaning.judge_readings, staging.RAW_READINGS),
        put(sources.notices, cleaning.judge_notices, staging.RAW_NOTICES),
        put(sources.sheets, cleaning.judge_stations, staging.RAW_STATIONS))


def clean_notices(wh: st.Warehouse) -> DataFrame:
    return cleaning.accepted(wh.read(staging.RAW_NOTICES), cleaning.NOTICE_LINEAGE)


def clean_stations(wh: st.Warehouse) -> DataFrame:
    return cleaning.accepted(wh.read(staging.RAW_STATIONS), cleaning.STATION_LINEAGE)


def reading_rejects(wh: st.Warehouse) -> DataFrame:
    return cleaning.rejected(wh.read(staging.RAW_READINGS), READINGS_SCHEMA)


def notice_rejects(wh: st.Warehouse) -> DataFrame:
    return cleaning.rejected(wh.read(staging.RAW_NOTICES), NOTICES_SCHEMA)


def station_rejects(wh: st.Warehouse) -> DataFrame:
    return cleaning.rejected(wh.read(staging.RAW_STATIONS), SHEETS_SCHEMA)


def month_of(c: F.Column) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def station_bucket(df: DataFrame, station: str) -> F.Column:
    """Bucket of a station: a hash of its id modulo the configured number
    of buckets (``spark.climstar.stationBuckets``, default 1)."""
    n = int(df.sparkSession.conf.get(BUCKETS_CONF, "1"))
    return F.pmod(F.xxhash64(F.col(station)), F.lit(n)).cast("int")


def with_reading_month(clean: DataFrame) -> DataFrame:
    return clean.withColumns({
        MONTH: month_of(F.col("meteo_timestamp")),
        BUCKET: station_bucket(clean, "station_id")})


def with_day_month(daily_rows: DataFrame) -> DataFrame:
    return daily_rows.withColumns({
        MONTH: month_of(F.col("day")),
        BUCKET: station_bucket(daily_rows, "station_id")})


def put_daily(wh: st.Warehouse, match: str) -> None:
    readings, stations, notices = (wh.read(CLEAN_READINGS), clean_stations(wh),
                                   clean_notices(wh))
    per_day = daily.daily_weather(readings, stations, notices, match)
    wh.overwrite(with_day_month(daily.with_indicators(per_day)), DAILY,
                 PARTS)


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables differ in any row, found in one pass over both."""
    counts = (a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
              .groupBy(*a.columns).agg(F.sum("_n").alias("_n")))
    return not counts.where("_n <> 0").isEmpty()


def put_dimensions(wh: st.Warehouse, locations: DataFrame) -> None:
    """Bring the dimensions in line with the daily table and the station list.

    Members keep their keys and get their current attributes; those no longer
    observed are gone, and their keys are not given again.  Of the daily table
    only a few narrow columns are read.
    """
    days = wh.read(DAILY)
    stations = enrich.station_attributes(clean_stations(wh))
    for name, key, builder in (
            (DIM_TEMPS, "id_temps", lambda *known: dimensions.build_dim_temps(days, *known)),
            (DIM_STATION, "id_station", lambda *known: dimensions.build_dim_station(
                stations, days, locations, *known)),
            (DIM_ALERTE, "id_alerte", lambda *known: dimensions.build_dim_alerte(
                days, *known))):
        before, last = wh.read_or_none(name), wh.note(f"last/{key}") or 0
        members = builder(before, last)
        if before is None or _differ(members, before):
            written = wh.overwrite(members, name)
            wh.set_note(f"last/{key}", max(last, written.agg(F.max(key)).first()[0] or 0))


def fact_rows(wh: st.Warehouse, days: DataFrame) -> DataFrame:
    """Fact rows of the daily rows ``days``, keyed by the stored dimensions."""
    return fact.build_fact(days, wh.read(DIM_TEMPS), wh.read(DIM_STATION),
                           wh.read(DIM_ALERTE))


def bulk_load(wh: st.Warehouse, staged: Staged, locations: DataFrame, match: str) -> None:
    wh.overwrite(with_reading_month(cleaning.latest_readings(staged.readings)),
                 CLEAN_READINGS, PARTS)
    put_daily(wh, match)
    put_dimensions(wh, locations)
    wh.overwrite(fact_rows(wh, wh.read(DAILY)), FACT, fact.FACT_PARTITIONS)


# ---------------------------------------------------------------- the job


WITHDRAWN = "batches_withdrawn"


def build_warehouse(wh: st.Warehouse, sources: Sources,
                    match: str = enrich.STATION_DAY) -> DataFrame:
    """Apply every load of ``sources`` not yet applied; return table counts.

    A load is what a batch brought to one source at one time; further parts of a
    batch may follow later.  Batches that were withdrawn are left out.  ``match``
    selects how notifications are matched to readings (see
    :mod:`climstar.plans.enrich`).
    """
    enrich.check_match(match)
    # One row per load, of which there are few beside the rows they brought.
    applied = st.applied_loads(wh).collect()
    seen, withdrawn = set(applied), wh.note(WITHDRAWN) or []
    loads = [load for load in load_parts(sources).collect()
             if load not in seen and load.batch_id not in withdrawn]
    if loads or not wh.exists(FACT):
        def new(df: DataFrame, name: str) -> DataFrame:
            return df.where(in_loads(*([load for load in part if load.source == name]
                                       for part in (loads, applied))))

        with wh.changes():
            first = not wh.exists(FACT)
            staged = stage(wh, Sources(new(sources.readings, READINGS),
                                       new(sources.notices, NOTICES),
                                       new(sources.sheets, SHEETS), sources.locations))
            if first:
                bulk_load(wh, staged, sources.locations, match)
            else:
                from climstar.plans.incremental import apply_staged
                apply_staged(wh, staged, sources.locations, match)
            st.record_loads(wh, wh.spark.createDataFrame(loads, st.LEDGER_SCHEMA))
    return table_counts(star_of(wh))


@dataclass(frozen=True)
class Star:
    """The four star tables."""

    dim_temps: DataFrame
    dim_station: DataFrame
    dim_alerte: DataFrame
    fact: DataFrame


def star_of(wh: st.Warehouse) -> Star:
    return Star(wh.read(DIM_TEMPS), wh.read(DIM_STATION), wh.read(DIM_ALERTE),
                wh.read(FACT).select(*fact.FACT_COLUMNS))


def table_counts(star: Star, count_name: str = "row_count") -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_name))
        .select(F.lit(name).alias("table_name"), count_name)
        for name, df in ((DIM_TEMPS, star.dim_temps),
                         (DIM_STATION, star.dim_station),
                         (DIM_ALERTE, star.dim_alerte), (FACT, star.fact))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_new_files(wh: st.Warehouse, source_dir: str, match: str) -> None:
    """Apply the files of a source folder that the warehouse has not read yet.

    The listing of the folder is compared with that of the last time, so that a
    warehouse that is up to date reads no source file.
    """
    spark, names = wh.spark, (READINGS, NOTICES, SHEETS, LOCATIONS)
    files = {n: list_files(spark, f"{source_dir}/{n}.parquet") for n in names}
    seen = {n: hashlib.sha256(repr(f).encode()).hexdigest() for n, f in files.items()}
    before = wh.note(INPUT_FILES) or {}
    if seen == before:
        return
    known = {tuple(r) for r in wh.read(INPUT_FILES).collect()} if wh.exists(INPUT_FILES) else set()
    # Locations hold one row per station and are compared as a whole.
    fresh = {n: [f for f in files[n] if f not in known] for n in names[:3]}
    with wh.changes():
        sources = Sources.from_files(spark, source_dir, {
            n: [path for path, _, _ in f] for n, f in fresh.items()})
        build_warehouse(wh, sources, match)
        if before and seen[LOCATIONS] != before[LOCATIONS]:
            put_dimensions(wh, sources.locations)
        wh.append(spark.createDataFrame([f for part in fresh.values() for f in part],
                                        "path string, bytes long, modified long").coalesce(1),
                  INPUT_FILES)
        wh.set_note(INPUT_FILES, seen)


def ensure_warehouse(spark: SparkSession, source_dir: str,
                     match: str = enrich.STATION_DAY) -> st.Warehouse:
    """The warehouse of ``source_dir``, brought up to date with its files."""
    wh = open_warehouse(spark, source_dir, match)
    read_new_files(wh, source_dir, match)
    return wh


def star_for(spark: SparkSession, source_dir: str,
             match: str = enrich.STATION_DAY) -> Star:
    return star_of(ensure_warehouse(spark, source_dir, match))


# ------------------------------------------------------------ entry points


def build_warehouse_job(spark: SparkSession, source_dir: str,
                        match: str = enrich.STATION_DAY) -> DataFrame:
    """Load every batch of ``source_dir``; one row per star table."""
    return table_counts(star_for(spark, source_dir, match))


@dataclass(frozen=True)
class Cleaned:
    """The clean and reject tables of a warehouse."""

    readings: DataFrame
    reading_rejects: DataFrame
    notices: DataFrame
    notice_rejects: DataFrame
    stations: DataFrame
    station_rejects: DataFrame


def staged_clean(spark: SparkSession, source_dir: str,
                 match: str = enrich.STATION_DAY) -> Cleaned:
    """Clean and reject tables of ``source_dir``'s up-to-date warehouse."""
    wh = ensure_warehouse(spark, source_dir, match)
    c = cleaning
    return Cleaned(
        wh.read(CLEAN_READINGS).select(*c.CLEAN_READING_COLUMNS),
        reading_rejects(wh), clean_notices(wh), notice_rejects(wh),
        clean_stations(wh), station_rejects(wh))


def enriched(wh: st.Warehouse, match: str = enrich.STATION_DAY) -> DataFrame:
    """Every clean reading of a listed station with its station attributes and
    notification (15 columns), joined when read.

    Clean readings don't depend on how the warehouse matches notifications, so either
    way of matching can be asked of any warehouse.
    """
    return enrich.enrich(wh.read(CLEAN_READINGS), clean_stations(wh), clean_notices(wh),
                         match)


def enrich_readings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean readings of listed stations with station and same-day notice."""
    return enriched(ensure_warehouse(spark, source_dir))


def enrich_readings_station_match_job(spark: SparkSession, source_dir: str
                                      ) -> DataFrame:
    """As :func:`enrich_readings_job`, notices matched on station alone."""
    return enriched(ensure_warehouse(spark, source_dir), enrich.STATION)


def daily_table(spark: SparkSession, source_dir: str,
                match: str = enrich.STATION_DAY) -> DataFrame:
    """The stored station-day table: weather, notice attributes, indicators."""
    return ensure_warehouse(spark, source_dir, match).read(DAILY)


def daily_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather, rain and worst severity per station-day."""
    return daily_table(spark, source_dir).select(*daily.DAILY_WEATHER_COLUMNS)


def daily_indicators_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry streak, 30-day rain, score, stress and quality per station-day."""
    return daily_table(spark, source_dir).select(
        "station_id", "day", *daily.INDICATOR_COLUMNS)


def build_dim_temps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).dim_temps


def build_dim_station_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).dim_station


def build_dim_alerte_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).dim_alerte


def build_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).fact


def build_fact_station_match_job(spark: SparkSession, source_dir: str
                                 ) -> DataFrame:
    """The fact built with notices matched on the station alone."""
    return star_for(spark, source_dir, enrich.STATION).fact
