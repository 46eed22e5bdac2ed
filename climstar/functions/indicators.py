"""Daily drought and risk indicators as column expressions.

The thresholds and weights are parameters with the warehouse's values as
defaults.  The score is computed in doubles, term by term in a fixed order,
so that every engine that follows the same order gets the same integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality grades by number of missing daily aggregates: 0, 1, 2-3, 4+.
QUALITY_GRADES = ["Excellente", "Bonne", "Moyenne", "Faible"]
# Water-stress classes, most severe first, with (dry days, 30-day rain) cuts.
STRESS_CLASSES = [("Critique", 14, 5), ("Élevé", 7, 15), ("Modéré", 3, 30)]
STRESS_DEFAULT = "Normal"

# Risk score weights: drought, heat, wind, dry air; rain relief is subtracted.
W_DROUGHT, W_HEAT, W_WIND, W_DRY_AIR = 0.35, 0.30, 0.20, 0.15
RELIEF_CAP = 40.0


def _clip(x: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _d(c: Column) -> Column:
    return c.cast("double")


def risk_score(dry_days: Column, t_max: Column, wind_max: Column,
               humidity: Column, rain_30d: Column) -> Column:
    """Integer 0..100 from drought, heat, wind and dry air, less rain relief.

    A NULL maximum temperature or wind reads as 0, a NULL humidity as 50 and
    a NULL 30-day rain as 0.
    """
    drought = F.least(F.lit(100.0), 5.0 * _d(dry_days))
    heat = _clip(4.0 * (F.coalesce(_d(t_max), F.lit(0.0)) - 25.0))
    wind = F.least(F.lit(100.0), 2.0 * F.coalesce(_d(wind_max), F.lit(0.0)))
    dry_air = _clip(1.5 * (60.0 - F.coalesce(_d(humidity), F.lit(50.0))))
    relief = F.least(F.lit(RELIEF_CAP), F.coalesce(_d(rain_30d), F.lit(0.0)))
    total = (((W_DROUGHT * drought + W_HEAT * heat) + W_WIND * wind)
             + W_DRY_AIR * dry_air) - relief
    return F.floor(_clip(total) + 0.5).cast("int")


def water_stress(dry_days: Column, rain_30d: Column) -> Column:
    """First class whose dry-day or 30-day-rain threshold is met."""
    expr = F.lit(STRESS_DEFAULT)
    for label, min_dry, max_rain in reversed(STRESS_CLASSES):
        expr = F.when((dry_days >= min_dry) | (rain_30d < max_rain),
                      F.lit(label)).otherwise(expr)
    return expr


def quality_grade(columns: list[Column]) -> Column:
    """Grade by how many of the given daily aggregates are NULL."""
    nulls = sum((c.isNull().cast("int") for c in columns), F.lit(0))
    return (F.when(nulls == 0, F.lit(QUALITY_GRADES[0]))
            .when(nulls == 1, F.lit(QUALITY_GRADES[1]))
            .when(nulls <= 3, F.lit(QUALITY_GRADES[2]))
            .otherwise(F.lit(QUALITY_GRADES[3])))
