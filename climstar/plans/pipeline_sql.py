"""The load pipeline written as plain SQL over the raw tables (DuckDB dialect).

An independent statement of what the Spark jobs compute, used by the tests
to check them: the raw tables are registered as views under their own
names and each query below must return the same rows as its Spark job.
Means are rounded half up from exact integer sums of hundredths, and the
risk score is summed in doubles in the same order as the Spark expression.
"""

from __future__ import annotations

# Trim of U+0000..U+0020 at both ends.
_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_MISSING = "({0} IS NULL OR {0} = '' OR lower({0}) = 'null')"
_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_BAD_NUMBER = f"(NOT {_MISSING} AND NOT regexp_full_match({{0}}, {_PLAIN}))"
_WIDE = "CASE WHEN " + _MISSING + " THEN NULL ELSE TRY_CAST({0} AS DECIMAL(38,18)) END"


def _t(c: str) -> str:
    return _TRIM.format(c)


def _missing(c: str) -> str:
    return _MISSING.format(c)


def _bad_number(c: str) -> str:
    return _BAD_NUMBER.format(c)


def _wide(c: str) -> str:
    return _WIDE.format(c)


def _in_range(c: str, lo: str | None, hi: str | None) -> str:
    cond = []
    if lo is not None:
        cond.append(f"{c} >= {lo}")
    if hi is not None:
        cond.append(f"{c} <= {hi}")
    return (f"CAST(round(CASE WHEN {' AND '.join(cond)} THEN {c} END, 2) "
            f"AS DECIMAL(6,2))")


def _mean2(c: str) -> str:
    """Mean of non-null decimal(6,2) values, rounded half up to 2 decimals."""
    s = f"sum(CAST({c} * 100 AS BIGINT))"
    n = f"count({c})"
    return (f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * "
            f"((2 * abs({s}) + {n}) // (2 * {n})) END AS DECIMAL(18,0)) * 0.01 "
            f"AS DECIMAL(6,2))")


_READING_CODES = f"""CASE
    WHEN t_st IS NULL OR NOT regexp_full_match(t_st, '-?[0-9]+')
         OR TRY_CAST(t_st AS INTEGER) IS NULL THEN 'BAD_STATION'
    WHEN t_time IS NULL
         OR NOT regexp_full_match(t_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         OR CAST(substr(t_time, 12, 2) AS INTEGER) > 23
         OR TRY_CAST(t_time AS TIMESTAMP) IS NULL THEN 'BAD_TIME'
    WHEN {_bad_number('t_temp')} THEN 'BAD_TEMP'
    WHEN {_bad_number('t_hum')} THEN 'BAD_HUM'
    WHEN {_bad_number('t_wind')} THEN 'BAD_WIND'
  END"""

_READING_MESSAGES = """CASE error_code
    WHEN 'BAD_STATION' THEN 'station code is not an integer'
    WHEN 'BAD_TIME' THEN 'reading time is not a valid yyyy-MM-dd HH:mm:ss time'
    WHEN 'BAD_TEMP' THEN 'temperature is not a number'
    WHEN 'BAD_HUM' THEN 'humidity is not a number'
    WHEN 'BAD_WIND' THEN 'wind speed is not a number'
  END"""

READINGS_CTES = f"""
r_trim AS (
  SELECT *, {_t('st_id')} AS t_st, {_t('reading_time')} AS t_time,
         {_t('temp_c')} AS t_temp, {_t('hum_pct')} AS t_hum,
         {_t('wind_speed')} AS t_wind
  FROM weather_readings
),
r_checked AS (SELECT *, {_READING_CODES} AS error_code FROM r_trim),
reading_rejects AS (
  SELECT batch_id, source_file, line_no, load_ts, reading_time, st_id, temp_c,
         hum_pct, wind_speed, error_code, {_READING_MESSAGES} AS error_message
  FROM r_checked WHERE error_code IS NOT NULL
),
r_typed AS (
  SELECT CAST(t_st AS INTEGER) AS station_id,
         CAST(t_time AS TIMESTAMP) AS meteo_timestamp,
         {_wide('t_temp')} AS temperature, {_wide('t_hum')} AS humidity,
         {_wide('t_wind')} AS wind_speed,
         load_ts, batch_id, source_file, line_no
  FROM r_checked WHERE error_code IS NULL
),
clean_readings AS (
  SELECT station_id, meteo_timestamp,
         {_in_range('temperature', '-50', '60')} AS temperature,
         {_in_range('humidity', '0', '100')} AS humidity,
         {_in_range('wind_speed', '0', '9999.99')} AS wind_speed,
         load_ts
  FROM r_typed
  QUALIFY row_number() OVER (PARTITION BY station_id, meteo_timestamp
      ORDER BY load_ts DESC, batch_id DESC, source_file DESC, line_no DESC) = 1
)"""

_NOTICE_CODES = f"""CASE
    WHEN t_code IS NULL OR NOT regexp_full_match(t_code, '[0-9]+')
         OR TRY_CAST(t_code AS INTEGER) IS NULL THEN 'BAD_STATION'
    WHEN t_date IS NULL
         OR NOT regexp_full_match(t_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR TRY_CAST(t_date AS DATE) IS NULL THEN 'BAD_DATE'
    WHEN {_bad_number('t_precip')} THEN 'BAD_PRECIP'
  END"""

_NOTICE_MESSAGES = """CASE error_code
    WHEN 'BAD_STATION' THEN 'station code is not an integer'
    WHEN 'BAD_DATE' THEN 'notice date is not a valid yyyy-MM-dd date'
    WHEN 'BAD_PRECIP' THEN 'precipitation is not a number'
  END"""

NOTICES_CTES = f"""
n_trim AS (
  SELECT *, {_t('station_code')} AS t_code, {_t('notice_date')} AS t_date,
         {_t('precip_mm')} AS t_precip, {_t('type_precip')} AS t_type,
         {_t('severity_index')} AS t_sev, {_t('alert_msg')} AS t_msg
  FROM precip_notices
),
n_checked AS (SELECT *, {_NOTICE_CODES} AS error_code FROM n_trim),
notice_rejects AS (
  SELECT batch_id, source_file, file_pos, load_ts, notice_date, station_code,
         precip_mm, type_precip, severity_index, alert_msg, error_code,
         {_NOTICE_MESSAGES} AS error_message
  FROM n_checked WHERE error_code IS NOT NULL
),
clean_notifications AS (
  SELECT CAST(t_code AS INTEGER) AS station_code,
         CAST(t_date AS DATE) AS notif_date,
         TRY_CAST(round(CASE WHEN {_wide('t_precip')} < 0 THEN 0
                             ELSE {_wide('t_precip')} END, 2) AS DECIMAL(6,2))
           AS precip_mm,
         CASE WHEN lower(t_type) IN ('pluie', 'neige', 'grêle', 'aucune')
              THEN t_type ELSE 'Aucune' END AS type_precip,
         CASE WHEN lower(t_sev) IN ('ras', 'jaune', 'orange', 'rouge')
              THEN t_sev ELSE 'RAS' END AS severity_index,
         t_msg AS alert_msg, batch_id, source_file, file_pos, load_ts
  FROM n_checked WHERE error_code IS NULL
)"""

_STATION_CODES = f"""CASE
    WHEN t_id IS NULL OR NOT regexp_full_match(t_id, '[0-9]+(\\.0)?')
         OR TRY_CAST(regexp_replace(t_id, '\\.0$', '') AS INTEGER) IS NULL
      THEN 'BAD_STATION'
    WHEN NOT {_missing('t_alt')}
         AND (NOT regexp_full_match(t_alt, '[0-9]+(\\.0)?')
              OR TRY_CAST(regexp_replace(t_alt, '\\.0$', '') AS INTEGER) IS NULL)
      THEN 'BAD_ALTITUDE'
  END"""

_STATION_MESSAGES = """CASE error_code
    WHEN 'BAD_STATION' THEN 'station code is not an integer'
    WHEN 'BAD_ALTITUDE' THEN 'altitude is not an integer'
  END"""


def _present(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN NULL ELSE {c} END"


STATIONS_CTES = f"""
s_trim AS (
  SELECT *, {_t('id_station')} AS t_id, {_t('nom_station')} AS t_nom,
         {_t('ville')} AS t_ville, {_t('altitude')} AS t_alt,
         {_t('zone_geo')} AS t_zone, {_t('capteur_type')} AS t_capteur
  FROM station_sheets
),
s_checked AS (SELECT *, {_STATION_CODES} AS error_code FROM s_trim),
station_rejects AS (
  SELECT batch_id, source_file, sheet_name, row_no, load_ts, id_station,
         nom_station, ville, altitude, zone_geo, capteur_type, error_code,
         {_STATION_MESSAGES} AS error_message
  FROM s_checked WHERE error_code IS NOT NULL
),
clean_stations AS (
  SELECT CAST(regexp_replace(t_id, '\\.0$', '') AS INTEGER) AS station_id,
         {_present('t_nom')} AS station_name, {_present('t_ville')} AS city,
         {_present('t_zone')} AS region,
         CASE WHEN {_missing('t_alt')} THEN NULL
              ELSE CAST(regexp_replace(t_alt, '\\.0$', '') AS INTEGER) END
           AS altitude_m,
         {_present('t_capteur')} AS station_type,
         batch_id, source_file, sheet_name, row_no, load_ts
  FROM s_checked WHERE error_code IS NULL
),
stations_latest AS (
  SELECT station_id, station_name, city, region, altitude_m, station_type
  FROM clean_stations
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY load_ts DESC,
      batch_id DESC, source_file DESC, sheet_name DESC, row_no DESC) = 1
)"""

CLEAN_CTES = ",".join([READINGS_CTES, NOTICES_CTES, STATIONS_CTES])


def _enrich_ctes(match: str) -> str:
    if match == "station_day":
        part, cond = ("station_code, notif_date",
                      "n.station_code = r.station_id AND "
                      "n.notif_date = CAST(r.meteo_timestamp AS DATE)")
    else:
        part, cond = "station_code", "n.station_code = r.station_id"
    return f"""
notices_attached AS (
  SELECT * FROM clean_notifications
  QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY load_ts DESC,
      batch_id DESC, source_file DESC, file_pos DESC) = 1
),
enriched AS (
  SELECT r.station_id, r.meteo_timestamp, r.temperature, r.humidity,
         r.wind_speed, s.station_name, s.city, s.region, s.altitude_m,
         s.station_type, n.notif_date, n.precip_mm, n.type_precip,
         n.severity_index, n.alert_msg
  FROM clean_readings r
  JOIN stations_latest s ON s.station_id = r.station_id
  LEFT JOIN notices_attached n ON {cond}
)"""


_RANK = ("CASE lower({0}) WHEN 'jaune' THEN 1 WHEN 'orange' THEN 2 "
         "WHEN 'rouge' THEN 3 ELSE 0 END")


def _daily_ctes(match: str) -> str:
    rain = ("coalesce(max(precip_mm), 0)" if match == "station_day"
            else "sum(coalesce(precip_mm, 0))")
    score = """CAST(floor(least(greatest(
        ((( CAST(0.35 AS DOUBLE) * least(CAST(100 AS DOUBLE), CAST(5 AS DOUBLE) * CAST(jours_sans_pluie AS DOUBLE))
          + CAST(0.30 AS DOUBLE) * least(greatest(CAST(4 AS DOUBLE) * (coalesce(CAST(temperature_max AS DOUBLE), CAST(0 AS DOUBLE)) - CAST(25 AS DOUBLE)), CAST(0 AS DOUBLE)), CAST(100 AS DOUBLE)))
          + CAST(0.20 AS DOUBLE) * least(CAST(100 AS DOUBLE), CAST(2 AS DOUBLE) * coalesce(CAST(wind_speed_max AS DOUBLE), CAST(0 AS DOUBLE))))
          + CAST(0.15 AS DOUBLE) * least(greatest(CAST(1.5 AS DOUBLE) * (CAST(60 AS DOUBLE) - coalesce(CAST(humidite_moyenne AS DOUBLE), CAST(50 AS DOUBLE))), CAST(0 AS DOUBLE)), CAST(100 AS DOUBLE)))
          - least(CAST(40 AS DOUBLE), coalesce(CAST(idhc_30j AS DOUBLE), CAST(0 AS DOUBLE))),
        CAST(0 AS DOUBLE)), CAST(100 AS DOUBLE)) + CAST(0.5 AS DOUBLE)) AS INTEGER)"""
    return f"""
daily_weather AS (
  SELECT station_id, CAST(meteo_timestamp AS DATE) AS day,
         max(temperature) AS temperature_max,
         min(temperature) AS temperature_min,
         {_mean2('temperature')} AS temperature_moy,
         {_mean2('coalesce(humidity, 0)')} AS humidite_moyenne,
         max(wind_speed) AS wind_speed_max,
         CAST({rain} AS DECIMAL(12,2)) AS precipitations_jour,
         max({_RANK.format('severity_index')}) AS severity_rank
  FROM enriched GROUP BY 1, 2
),
d_numbered AS (
  SELECT *, coalesce(precipitations_jour, 0) AS rain,
         row_number() OVER (PARTITION BY station_id ORDER BY day) AS rn
  FROM daily_weather
),
d_windows AS (
  SELECT *,
    CAST(rn - coalesce(max(CASE WHEN rain > 0 THEN rn END) OVER (
        PARTITION BY station_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER)
      AS jours_sans_pluie,
    CAST(round(greatest(sum(rain) OVER (PARTITION BY station_id ORDER BY day
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW), 0), 2)
      AS DECIMAL(12,2)) AS idhc_30j
  FROM d_numbered
),
daily_indicators AS (
  SELECT *,
    {score} AS score_risque,
    CASE WHEN jours_sans_pluie >= 14 OR idhc_30j < 5 THEN 'Critique'
         WHEN jours_sans_pluie >= 7 OR idhc_30j < 15 THEN 'Élevé'
         WHEN jours_sans_pluie >= 3 OR idhc_30j < 30 THEN 'Modéré'
         ELSE 'Normal' END AS niveau_stress_hydrique,
    CASE (CAST(temperature_max IS NULL AS INTEGER)
          + CAST(temperature_min IS NULL AS INTEGER)
          + CAST(temperature_moy IS NULL AS INTEGER)
          + CAST(humidite_moyenne IS NULL AS INTEGER)
          + CAST(wind_speed_max IS NULL AS INTEGER)
          + CAST(precipitations_jour IS NULL AS INTEGER))
      WHEN 0 THEN 'Excellente' WHEN 1 THEN 'Bonne' WHEN 2 THEN 'Moyenne'
      WHEN 3 THEN 'Moyenne' ELSE 'Faible' END AS qualite_donnee
  FROM d_windows
)"""


STAR_BODY = """
dim_temps AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id_temps,
         d AS date_complete, CAST(year(d) AS INTEGER) AS annee,
         CAST(month(d) AS INTEGER) AS mois, CAST(day(d) AS INTEGER) AS jour,
         CAST(quarter(d) AS INTEGER) AS trimestre,
         CAST(week(d) AS INTEGER) AS semaine_annee,
         ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi',
          'Samedi'][dayofweek(d) + 1] AS jour_semaine,
         dayofweek(d) IN (0, 6) AS est_weekend,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Hiver'
              WHEN month(d) IN (3, 4, 5) THEN 'Printemps'
              WHEN month(d) IN (6, 7, 8) THEN 'Eté' ELSE 'Automne' END
           AS saison
  FROM (SELECT CAST(meteo_timestamp AS DATE) AS d FROM enriched
        UNION SELECT notif_date FROM enriched WHERE notif_date IS NOT NULL)
),
dim_station AS (
  SELECT CAST(row_number() OVER (ORDER BY s.station_id) AS INTEGER)
           AS id_station,
         s.station_id AS code_station, s.station_name AS nom_station,
         s.city AS ville, s.region AS zone_geo, s.altitude_m AS altitude,
         s.station_type AS capteur_type, l.latitude, l.longitude,
         l.date_installation,
         CASE WHEN l.code_station IS NULL THEN TRUE ELSE l.actif END AS actif
  FROM (SELECT DISTINCT station_id, station_name, city, region, altitude_m,
               station_type FROM enriched) s
  LEFT JOIN station_locations l ON l.code_station = s.station_id
),
dim_alerte AS (
  SELECT CAST(row_number() OVER (ORDER BY lt, ls) AS INTEGER) AS id_alerte,
         type_precip, severity_index,
         """ + _RANK.format("severity_index") + """ AS niveau_urgence,
         ['vert', 'jaune', 'orange', 'rouge'][""" + _RANK.format("severity_index") + """ + 1]
           AS code_couleur,
         type_precip || ' ' || severity_index AS description
  FROM (SELECT lower(type_precip) AS lt, lower(severity_index) AS ls,
               min(type_precip) AS type_precip,
               min(severity_index) AS severity_index
        FROM enriched
        WHERE type_precip IS NOT NULL AND severity_index IS NOT NULL
        GROUP BY 1, 2)
),
fait_releves_climatiques AS (
  SELECT CAST(ds.id_station AS BIGINT) * 100000000
           + (year(d.day) * 10000 + month(d.day) * 100 + day(d.day))
           AS id_releve,
         t.id_temps, ds.id_station, a.id_alerte,
         d.temperature_max, d.temperature_min, d.temperature_moy,
         d.humidite_moyenne, d.wind_speed_max, d.precipitations_jour,
         CAST(0 AS DECIMAL(6,2)) AS radiation_solaire, d.idhc_30j,
         d.jours_sans_pluie, d.score_risque, d.niveau_stress_hydrique,
         d.qualite_donnee
  FROM daily_indicators d
  JOIN dim_temps t ON t.date_complete = d.day
  JOIN dim_station ds ON ds.code_station = d.station_id
  LEFT JOIN (SELECT lower(severity_index) AS lbl, max(id_alerte) AS id_alerte
             FROM dim_alerte GROUP BY 1) a
    ON a.lbl = lower(CASE d.severity_rank WHEN 0 THEN 'RAS' WHEN 1 THEN 'Jaune'
                     WHEN 2 THEN 'Orange' ELSE 'Rouge' END)
)"""


def pipeline_ctes(match: str = "station_day") -> str:
    """Every CTE from the raw tables to the four star tables."""
    return ",".join([CLEAN_CTES, _enrich_ctes(match), _daily_ctes(match),
                     STAR_BODY])


# The CTE chain of the default (per station-day) build.
STAR_CTES = pipeline_ctes("station_day")
# The CTE chain of the build that matches notifications on station alone.
STAR_CTES_STATION_MATCH = pipeline_ctes("station")


def with_star(select: str, match: str = "station_day",
              extra_ctes: str = "") -> str:
    """A query over the star of the given build, after optional extra CTEs."""
    ctes = STAR_CTES if match == "station_day" else STAR_CTES_STATION_MATCH
    if extra_ctes:
        ctes = f"{ctes},\n{extra_ctes}"
    return f"WITH {ctes}\n{select}"


CLEAN_READINGS_SQL = with_star("SELECT * FROM clean_readings")
READING_REJECTS_SQL = with_star("SELECT * FROM reading_rejects")
CLEAN_NOTIFICATIONS_SQL = with_star("SELECT * FROM clean_notifications")
NOTICE_REJECTS_SQL = with_star("SELECT * FROM notice_rejects")
CLEAN_STATIONS_SQL = with_star("SELECT * FROM clean_stations")
STATION_REJECTS_SQL = with_star("SELECT * FROM station_rejects")
ENRICH_READINGS_SQL = with_star("SELECT * FROM enriched")
ENRICH_READINGS_STATION_MATCH_SQL = with_star("SELECT * FROM enriched",
                                              "station")
DAILY_WEATHER_SQL = with_star(
    "SELECT station_id, day, temperature_max, temperature_min, "
    "temperature_moy, humidite_moyenne, wind_speed_max, precipitations_jour, "
    "severity_rank FROM daily_weather")
DAILY_INDICATORS_SQL = with_star(
    "SELECT station_id, day, jours_sans_pluie, idhc_30j, score_risque, "
    "niveau_stress_hydrique, qualite_donnee FROM daily_indicators")
BUILD_DIM_TEMPS_SQL = with_star("SELECT * FROM dim_temps")
BUILD_DIM_STATION_SQL = with_star("SELECT * FROM dim_station")
BUILD_DIM_ALERTE_SQL = with_star("SELECT * FROM dim_alerte")
BUILD_FACT_SQL = with_star("SELECT * FROM fait_releves_climatiques")
BUILD_FACT_STATION_MATCH_SQL = with_star(
    "SELECT * FROM fait_releves_climatiques", "station")
