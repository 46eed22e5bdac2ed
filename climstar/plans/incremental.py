"""Incremental loads: bring a built warehouse up to date with new rows.

A load brings new reading versions (corrections, late lines, copies), new
notifications and possibly a new version of the station list.  Their effect on
the warehouse is local in time:

* a reading or notification changes the weather of its own station-day;
* a station that joins the list brings in every day of its readings;
* a station-day's change moves the 30-day rain of the next 29 calendar days
  and the dry streak up to the station's next wet day.

So for each touched station only the days from its earliest touched day
``d0`` onwards are recomputed.  They need the stored days back to
``d0 - 29`` for the rolling rain, plus one stored day before ``d0`` whose
known streak the recomputed series carries on from.  Clean readings are
read only for the touched station-days, through the partitions that hold them;
of the daily table and the fact, only partitions with a changed row are rewritten.

Taking a batch back out (:func:`withdraw_batch`) is the same work: what it
touched is computed again from the rows that remain.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climstar.plans import cleaning, daily, enrich, fact, pipeline_sql, staging
from climstar.plans import warehouse as W
from climstar.session import ensure_checkpoint_dir
from climstar.sources import store as st
from climstar.sources.tables import SHEETS, Sources, read_table

RAIN_WINDOW_DAYS = 30
KEY = ["station_id", "day"]
# Daily measure and indicator columns compared to decide whether a
# station-day's fact changed.
COMPARED = (daily.WEATHER_COLUMNS + ["radiation_solaire"]
            + daily.INDICATOR_COLUMNS)


@dataclass(frozen=True)
class Touched:
    """Station-days touched by an increment, and its earliest day per
    station."""

    days: DataFrame
    first_day: DataFrame


def relisted_stations(wh: st.Warehouse) -> DataFrame:
    """Stations that joined or left the list since before the present changes."""
    now, before = (W.clean_stations(w).select("station_id").distinct()
                   for w in (wh, wh.at(wh.version)))
    return now.exceptAll(before).unionByName(before.exceptAll(now))


def touched_days(wh: st.Warehouse, readings: DataFrame, notices: DataFrame,
                 sheets: DataFrame, match: str) -> Touched:
    """Station-days whose rows may have changed.

    ``readings`` and ``notices`` are clean rows that came or went; ``sheets`` tells
    whether the station list did.  Only then are readings of other days looked at:
    all those of stations that joined or left.  New attributes of a station touch none
    of its days, as only the station dimension holds them.
    """
    days = readings.select("station_id",
                           F.to_date("meteo_timestamp").alias("day"))
    whole_stations = None if sheets.isEmpty() else relisted_stations(wh)
    noted = notices.select(F.col("station_code").alias("station_id"),
                           F.col("notif_date").alias("day"))
    if match == enrich.STATION_DAY:
        days = days.unionByName(noted)
    else:
        # The station's latest notice is attached to all its days.
        noted = noted.select("station_id")
        whole_stations = noted if whole_stations is None else whole_stations.union(noted)
    if whole_stations is not None:
        days = days.unionByName(
            wh.read(W.CLEAN_READINGS).join(whole_stations, "station_id", "left_semi")
            .select("station_id", F.to_date("meteo_timestamp").alias("day")))
    touched = days.distinct().checkpoint(eager=True)
    first = touched.groupBy("station_id").agg(F.min("day").alias("_d0"))
    return Touched(touched, first)


def touched_inputs(wh: st.Warehouse, touched: Touched, match: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Clean readings and notifications of the touched station-days.

    Readings are read only from the partitions of touched days (a partition
    filter) and then only for the touched days.
    """
    parts = W.with_day_month(touched.days)
    readings = (wh.read(W.CLEAN_READINGS)
                .where(st.partition_filter(parts, W.PARTS))
                .withColumn("day", F.to_date("meteo_timestamp"))
                .join(touched.days, KEY, "left_semi")
                .drop("day"))
    notices = W.clean_notices(wh)
    if match == enrich.STATION_DAY:
        notices = notices.join(
            touched.days.select(F.col("station_id").alias("station_code"),
                                F.col("day").alias("notif_date")),
            ["station_code", "notif_date"], "left_semi")
    else:
        notices = notices.join(
            touched.days.select(F.col("station_id").alias("station_code"))
            .distinct(), "station_code", "left_semi")
    return readings, notices


def recompute_weather(wh: st.Warehouse, touched: Touched, match: str
                      ) -> DataFrame:
    """Daily weather of the touched station-days from the clean tables."""
    readings, notices = touched_inputs(wh, touched, match)
    return daily.daily_weather(readings, W.clean_stations(wh), notices, match)


def recompute_days(wh: st.Warehouse, touched: Touched, weather: DataFrame,
                   earliest) -> DataFrame:
    """Daily rows with indicators of every touched station from its ``d0``.

    Stored rows from ``d0 - 29`` feed the rolling rain; the latest stored
    row before ``d0`` (the anchor) carries the dry streak in.  Only months
    from the earliest ``d0 - 29`` are read, plus, for the rare station whose
    anchor lies further back, that one row.
    """
    lookback = RAIN_WINDOW_DAYS - 1
    lo_month = (earliest - dt.timedelta(days=lookback)).strftime("%Y-%m")
    buckets = W.with_day_month(touched.first_day.withColumn(
        "day", F.col("_d0")))
    stored = wh.read(W.DAILY).where(st.partition_filter(buckets, [W.BUCKET]))
    recent = (stored.where(F.col(W.MONTH) >= F.lit(lo_month))
              .join(touched.first_day, "station_id"))
    anchors = (recent.where(F.col("day") < F.col("_d0"))
               .groupBy("station_id").agg(F.max("day").alias("_anchor")))
    context = (recent.join(anchors, "station_id", "left")
               .where((F.col("day") >= F.date_sub("_d0", lookback))
                      | (F.col("day") == F.col("_anchor")))
               .drop("_anchor"))
    missing = touched.first_day.join(anchors, "station_id", "left_anti")
    if not missing.isEmpty():
        older = (stored.where(F.col(W.MONTH) < F.lit(lo_month))
                 .join(missing, "station_id")
                 .where(F.col("day") < F.col("_d0")))
        last = older.groupBy("station_id").agg(F.max("day").alias("day"))
        context = context.unionByName(older.join(last, KEY, "left_semi"))
    kept = (context.join(touched.days, KEY, "left_anti")
            .select(*weather.columns,
                    F.col("jours_sans_pluie").alias("_carried"), "_d0"))
    fresh = (weather.join(touched.first_day, "station_id")
             .select(*weather.columns,
                     F.lit(None).cast("int").alias("_carried"), "_d0"))
    series = daily.with_indicators(kept.unionByName(fresh), RAIN_WINDOW_DAYS,
                                   carried_streak="_carried")
    return (series.where(F.col("day") >= F.col("_d0"))
            .drop("_carried", "_d0"))


def put_days(wh: st.Warehouse, touched: Touched, days: DataFrame, earliest) -> DataFrame:
    """Put recomputed daily rows in place of the stored ones from each touched
    station's ``d0`` on, in the partitions where they differ; return those that do."""
    stored = wh.read(W.DAILY).where(
        F.col(W.MONTH) >= F.lit(earliest.strftime("%Y-%m")))
    old = (stored.join(touched.first_day, "station_id").where(F.col("day") >= F.col("_d0"))
           .select(*days.columns))
    changed = days.exceptAll(old).checkpoint(eager=True)
    gone = old.join(days, KEY, "left_anti").select(*KEY, *W.PARTS).checkpoint(eager=True)
    parts = changed.select(*W.PARTS).unionByName(gone.select(*W.PARTS))
    replaced = changed.select(*KEY).unionByName(gone.select(*KEY))
    kept = (stored.where(st.partition_filter(parts, W.PARTS))
            .join(replaced, KEY, "left_anti"))
    wh.replace_partitions(kept.unionByName(changed), W.DAILY, W.PARTS, emptied=parts)
    return changed


def put_facts(wh: st.Warehouse, locations: DataFrame) -> None:
    """Bring dimensions and fact in line with the daily table.

    The fact follows it partition by partition.  Only when another alert member
    now stands for a severity label, or a station's key is gone, does the fact of
    older days change as well; that is rare, as there are few alert pairs.
    """
    before = wh.at(wh.version)
    W.put_dimensions(wh, locations)
    alerts = [sorted(fact.alert_for_label(w.read(W.DIM_ALERTE)).collect(), key=str)
              if w.exists(W.DIM_ALERTE) else [] for w in (before, wh)]
    days = wh.read(W.DAILY)
    if alerts[0] != alerts[1]:
        wh.overwrite(W.fact_rows(wh, days), W.FACT, fact.FACT_PARTITIONS)
        return
    changed = wh.changed_partitions(W.DAILY, before)
    was = before.read(W.DAILY).where(changed).select(*W.PARTS)
    wh.replace_partitions(W.fact_rows(wh, days.where(changed)), W.FACT,
                          fact.FACT_PARTITIONS, emptied=was)


def recompute(wh: st.Warehouse, touched: Touched, locations: DataFrame, match: str
              ) -> DataFrame | None:
    """Compute all tables behind the clean ones again where ``touched`` says so.

    Returns the daily rows that were added or changed, or None if no day was touched.
    """
    earliest = touched.first_day.agg(F.min("_d0")).first()[0]
    if earliest is None:
        W.put_dimensions(wh, locations)  # listed stations may have new attributes
        return None
    weather = recompute_weather(wh, touched, match)
    days = W.with_day_month(recompute_days(wh, touched, weather, earliest))
    changed = put_days(wh, touched, days.checkpoint(eager=True), earliest)
    put_facts(wh, locations)
    return changed


def apply_staged(wh: st.Warehouse, new: W.Staged, locations: DataFrame,
                 match: str = enrich.STATION_DAY) -> DataFrame | None:
    """Apply raw rows just staged; return the daily rows they added or changed."""
    ensure_checkpoint_dir(wh.spark)
    readings = cleaning.latest_readings(new.readings).checkpoint(eager=True)
    wh.merge_latest(W.with_reading_month(readings), W.CLEAN_READINGS,
                    ["station_id", "meteo_timestamp"], cleaning.READING_ORDER, W.PARTS)
    notices = cleaning.accepted(new.notices, cleaning.NOTICE_LINEAGE)
    touched = touched_days(wh, readings, notices, new.sheets, match)
    return recompute(wh, touched, locations, match)


def withdraw_batch(wh: st.Warehouse, batch_id: int, locations: DataFrame,
                   match: str = enrich.STATION_DAY) -> None:
    """Take a load batch back out, as if it had never been loaded.

    Corrected readings return to the version before, stations to the attributes
    before, and what only this batch brought is gone; other members keep their
    keys.  The batch is noted as withdrawn, so that no later run loads it again.
    """
    ensure_checkpoint_dir(wh.spark)
    withdrawn = wh.note(W.WITHDRAWN) or []
    if batch_id in withdrawn:
        return
    mine = F.col("batch_id") == batch_id
    with wh.changes():
        wh.set_note(W.WITHDRAWN, sorted([*withdrawn, batch_id]))
        taken = {}
        for name in (staging.RAW_READINGS, staging.RAW_NOTICES, staging.RAW_STATIONS):
            raw = wh.read(name)
            taken[name] = raw.where(mine)
            parts = taken[name].select(*W.RAW_PARTS).distinct()
            wh.replace_partitions(raw.where(st.partition_filter(parts, W.RAW_PARTS) & ~mine),
                                  name, W.RAW_PARTS, emptied=parts)
        wh.overwrite(st.applied_loads(wh).where(~mine).coalesce(1), st.LEDGER)
        # Where the batch had the latest version of a reading, the one before counts.
        lost = W.with_reading_month(
            cleaning.latest_readings(taken[staging.RAW_READINGS])).checkpoint(eager=True)
        keys = ["station_id", "meteo_timestamp"]
        stored = wh.read(W.CLEAN_READINGS).where(st.partition_filter(lost, W.PARTS))
        rest = cleaning.accepted(wh.read(staging.RAW_READINGS), cleaning.READING_ORDER)
        earlier = cleaning.latest_per_key(rest.join(lost, keys, "left_semi"), keys,
                                          cleaning.READING_ORDER)
        wh.replace_partitions(
            stored.join(lost, keys, "left_anti").unionByName(W.with_reading_month(earlier)),
            W.CLEAN_READINGS, W.PARTS, emptied=lost)
        notices = cleaning.accepted(taken[staging.RAW_NOTICES], cleaning.NOTICE_LINEAGE)
        touched = touched_days(wh, lost, notices, taken[staging.RAW_STATIONS], match)
        recompute(wh, touched, locations, match)


def create_tables(wh: st.Warehouse, sheets: DataFrame, locations: DataFrame,
                  match: str = enrich.STATION_DAY) -> None:
    """Create a warehouse that holds a station list and no readings yet."""
    none = [wh.spark.createDataFrame([], s) for s in (W.READINGS_SCHEMA, W.NOTICES_SCHEMA)]
    with wh.changes():
        W.bulk_load(wh, W.stage(wh, Sources(*none, sheets, locations)), locations, match)


def fact_changes(wh: st.Warehouse, before: st.Warehouse) -> DataFrame:
    """Station-days whose fact is new or has other values than ``before``.

    Only partitions that were written since are compared.
    """
    changed = wh.changed_partitions(W.FACT, before)

    def rows(w: st.Warehouse) -> DataFrame:
        return (w.read(W.FACT).where(changed)
                .join(w.read(W.DIM_TEMPS).select("id_temps", "date_complete"), "id_temps")
                .join(w.read(W.DIM_STATION).select("id_station", "code_station"), "id_station")
                .select("code_station", "date_complete", F.struct(*COMPARED).alias("_values")))

    was = rows(before).withColumnRenamed("_values", "_before")
    joined = rows(wh).join(was, ["code_station", "date_complete"], "left")
    return joined.select(
        "code_station", "date_complete",
        F.when(F.col("_before").isNull(), F.lit("new"))
        .when(F.col("_values") != F.col("_before"), F.lit("changed")).alias("change")
    ).where("change IS NOT NULL")


def ordered_batches(sources: Sources) -> DataFrame:
    """Load batches with their position in load order (1, 2, ...)."""
    w = Window.orderBy("load_ts", "batch_id")
    # One row per batch: a single partition is fine for a batch list.
    return W.load_batches(sources).withColumn("position",
                                              F.row_number().over(w))


# ------------------------------------------------------------------ loads


def load_in_order(wh: st.Warehouse, sources: Sources,
                  match: str = enrich.STATION_DAY,
                  batches_per_step: int | None = None) -> DataFrame:
    """Apply the pending batches in load order, ``batches_per_step`` at a
    time (all at once when None); return the ledger.

    Each step ends by recording its batches, so a load stopped at any point
    resumes with the first unrecorded batch, redoing a half-written one.
    The batch list (one small row per batch) is read on the driver to cut
    the steps.
    """
    if batches_per_step is None:
        W.build_warehouse(wh, sources, match)
        return st.applied_batches(wh)
    done = st.applied_batches(wh).select("batch_id", "load_ts")
    todo = (ordered_batches(sources)
            .join(done, ["batch_id", "load_ts"], "left_anti")
            .orderBy("position").select("load_ts").collect())
    cuts = [todo[i - 1].load_ts
            for i in range(batches_per_step, len(todo), batches_per_step)]
    if todo:
        cuts.append(todo[-1].load_ts)
    for cut in cuts:
        W.build_warehouse(wh, sources.up_to(cut), match)
    # A further part of a batch may carry a load time already passed.
    W.build_warehouse(wh, sources, match)
    return st.applied_batches(wh)


def last_sheets_batch(spark, source_dir: str) -> int | None:
    """The batch that last brought a station list."""
    last = (read_table(spark, source_dir, SHEETS)
            .orderBy(F.desc("load_ts"), F.desc("batch_id")).first())
    return last.batch_id if last else None


def batch_and_time(sources: Sources, batch_id: int | None = None):
    """``(batch_id, load_ts)`` of the given batch, or of the last loaded."""
    batches = W.load_batches(sources)
    if batch_id is not None:
        row = batches.where(F.col("batch_id") == batch_id).first()
        if row is None:
            raise ValueError(f"no load batch {batch_id}")
    else:
        row = batches.orderBy(F.desc("load_ts"), F.desc("batch_id")).first()
    return row.batch_id, row.load_ts


def warehouse_with(spark, source_dir: str, batch_id: int, purpose: str,
                   select=lambda sources: sources, prepare=lambda wh: None,
                   match: str = enrich.STATION_DAY):
    """A warehouse over ``select`` of the sources without a batch, to which the
    batch then came; returned as of before and after that.

    ``prepare`` may store further tables before the batch comes.
    """
    sources = select(Sources.from_dir(spark, source_dir))
    wh = st.Warehouse(spark, f"{W.warehouse_root(spark, source_dir, match)}"
                             f"-{purpose}-{batch_id}")
    if wh.note("without") is None:
        W.build_warehouse(wh, sources.without(batch_id), match)
        prepare(wh)
        wh.set_note("without", wh.version)
    W.build_warehouse(wh, sources, match)
    return wh.at(wh.note("without")), wh


def warehouse_through(spark, source_dir: str, batch_id: int | None = None,
                      match: str = enrich.STATION_DAY):
    """A warehouse over all rows loaded up to batch B's last, as of before and
    after an increment brought B."""
    b, ts = batch_and_time(Sources.from_dir(spark, source_dir), batch_id)
    return warehouse_with(spark, source_dir, b, "through", lambda s: s.up_to(ts),
                          match=match)


FACT_BY_NATURAL_KEY = ["code_station", "date_complete", "precipitations_jour",
                       "idhc_30j", "jours_sans_pluie", "score_risque",
                       "temperature_max", "temperature_moy",
                       "niveau_stress_hydrique", "qualite_donnee"]


def fact_by_natural_key(wh: st.Warehouse) -> DataFrame:
    star = W.star_of(wh)
    return (star.fact
            .join(star.dim_station.select("id_station", "code_station"),
                  "id_station")
            .join(star.dim_temps.select("id_temps", "date_complete"),
                  "id_temps")
            .select(*FACT_BY_NATURAL_KEY))


def incremental_fact_upsert_job(spark, source_dir: str,
                                batch_id: int | None = None) -> DataFrame:
    """The fact after applying batch B (default: the last one) to the
    warehouse of all earlier batches, by natural keys."""
    _, wh = warehouse_through(spark, source_dir, batch_id)
    return fact_by_natural_key(wh)


def affected_station_days_job(spark, source_dir: str,
                              batch_id: int | None = None) -> DataFrame:
    """Station-days whose fact row batch B adds or changes.

    By default B is the last batch that brought station sheets.
    """
    batch_id = last_sheets_batch(spark, source_dir) if batch_id is None else batch_id
    before, after = warehouse_through(spark, source_dir, batch_id)
    return fact_changes(after, before)


WITHDRAWN_COLUMNS = ["code_station", "date_complete", "altitude", "capteur_type",
                     "temperature_max", "temperature_moy", "humidite_moyenne",
                     "precipitations_jour", "idhc_30j", "jours_sans_pluie",
                     "score_risque", "niveau_stress_hydrique"]


def withdraw_batch_job(spark, source_dir: str, batch_id: int | None = None) -> DataFrame:
    """The fact, with its station, after batch B was taken back out.

    By default B is the last batch that brought station sheets.
    """
    batch_id = last_sheets_batch(spark, source_dir) if batch_id is None else batch_id
    sources = Sources.from_dir(spark, source_dir)
    wh = st.Warehouse(spark, f"{W.warehouse_root(spark, source_dir, enrich.STATION_DAY)}"
                             f"-withdrawn-{batch_id}")
    W.build_warehouse(wh, sources)
    withdraw_batch(wh, batch_id, sources.locations)
    star = W.star_of(wh)
    return (star.fact.join(star.dim_station, "id_station").join(star.dim_temps, "id_temps")
            .select(*WITHDRAWN_COLUMNS))


def restart_interrupted_load_job(spark, source_dir: str, steps: int = 3
                                 ) -> DataFrame:
    """Load every batch in load order in ``steps`` steps (a bulk load, then
    increments), resuming whatever an earlier stopped run left; returns the
    ledger of applied batches."""
    sources = Sources.from_dir(spark, source_dir)
    wh = st.Warehouse(spark, f"{W.warehouse_root(spark, source_dir, enrich.STATION_DAY)}"
                             f"-in-steps")
    n = W.load_batches(sources).count()
    per_step = max(1, -(-n // steps))
    return load_in_order(wh, sources, enrich.STATION_DAY, per_step).select(
        "batch_id", "applied_order", "load_ts")


# The fact by natural keys after the last batch: the star over all rows.
INCREMENTAL_FACT_UPSERT_SQL = pipeline_sql.with_star(
    "SELECT s.code_station, t.date_complete, " + ", ".join(
        f"f.{c}" for c in FACT_BY_NATURAL_KEY[2:])
    + " FROM fait_releves_climatiques f"
    " JOIN dim_station s ON s.id_station = f.id_station"
    " JOIN dim_temps t ON t.id_temps = f.id_temps")

# The ledger expected of a complete load, from the raw tables.
APPLIED_BATCHES_SQL = """
SELECT batch_id,
       CAST(row_number() OVER (ORDER BY load_ts, batch_id) AS INTEGER)
         AS applied_order,
       load_ts
FROM (SELECT batch_id, max(load_ts) AS load_ts
      FROM (SELECT batch_id, load_ts FROM weather_readings
            UNION ALL SELECT batch_id, load_ts FROM precip_notices
            UNION ALL SELECT batch_id, load_ts FROM station_sheets)
      GROUP BY batch_id)
"""

# The fact with its station as if the last batch with station sheets had never come.
WITHDRAWN_BATCH_SQL = pipeline_sql.with_star(
    f"SELECT {', '.join(WITHDRAWN_COLUMNS)} FROM fait_releves_climatiques f"
    " JOIN dim_station s ON s.id_station = f.id_station"
    " JOIN dim_temps t ON t.id_temps = f.id_temps")
for _table in ("weather_readings", "precip_notices", "station_sheets"):
    WITHDRAWN_BATCH_SQL = WITHDRAWN_BATCH_SQL.replace(
        f"FROM {_table}", f"FROM (SELECT * FROM {_table} WHERE batch_id <> (SELECT batch_id"
        " FROM main.station_sheets ORDER BY load_ts DESC, batch_id DESC LIMIT 1))")
