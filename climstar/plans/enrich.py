"""Enrichment: station attributes and the matching notification per reading.

Two matching modes for notifications:

* ``station_day`` (default): the latest notification of the station for the
  reading's own date.
* ``station``: the station's latest notification of any date, attached to
  every reading of the station - how loads keyed on the station alone
  behave, kept so that such loads can be reproduced and compared.

Readings of stations missing from the station list are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.operators.dedup import latest_per_key
from climstar.plans.cleaning import NOTICE_ORDER, latest_stations

STATION_DAY, STATION = "station_day", "station"
MATCH_MODES = (STATION_DAY, STATION)

STATION_ATTRS = ["station_name", "city", "region", "altitude_m", "station_type"]
NOTICE_ATTRS = ["notif_date", "precip_mm", "type_precip", "severity_index",
                "alert_msg"]
ENRICHED_COLUMNS = (["station_id", "meteo_timestamp", "temperature",
                     "humidity", "wind_speed"] + STATION_ATTRS + NOTICE_ATTRS)


def check_match(match: str) -> None:
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, not {match!r}")


def station_attributes(clean_stations: DataFrame) -> DataFrame:
    """One row per listed station: the attributes of its latest row."""
    return latest_stations(clean_stations).select("station_id", *STATION_ATTRS)


def notices_to_attach(clean_notices: DataFrame, match: str) -> DataFrame:
    """The notification used for each station-day (or station).

    Keyed by ``station_id`` and, in ``station_day`` mode, ``day``.
    """
    check_match(match)
    n = clean_notices.withColumnRenamed("station_code", "station_id")
    if match == STATION_DAY:
        n = n.withColumn("day", F.col("notif_date"))
        latest = latest_per_key(n, ["station_id", "day"], NOTICE_ORDER)
        return latest.select("station_id", "day", *NOTICE_ATTRS)
    latest = latest_per_key(n, ["station_id"], NOTICE_ORDER)
    return latest.select("station_id", *NOTICE_ATTRS)


def notice_keys(match: str) -> list[str]:
    return ["station_id", "day"] if match == STATION_DAY else ["station_id"]


def enrich(clean_readings: DataFrame, clean_stations: DataFrame,
           clean_notices: DataFrame, match: str = STATION_DAY) -> DataFrame:
    """One row per clean reading of a listed station, with 15 columns."""
    stations = station_attributes(clean_stations)
    notices = notices_to_attach(clean_notices, match)
    readings = clean_readings.withColumn("day", F.to_date("meteo_timestamp"))
    return (readings.join(stations, "station_id", "inner")
            .join(notices, notice_keys(match), "left")
            .select(*ENRICHED_COLUMNS))
