"""French calendar attributes of a date, for the calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Sunday first, matching Spark's dayofweek numbering 1..7.
WEEKDAYS_FR = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi",
               "Samedi"]

# Season labels (the summer label is spelled without its accent on purpose).
WINTER, SPRING, SUMMER, AUTUMN = "Hiver", "Printemps", "Eté", "Automne"


def season(d: Column) -> Column:
    """Dec-Feb Hiver, Mar-May Printemps, Jun-Aug Eté, Sep-Nov Automne."""
    m = F.month(d)
    return (F.when(m.isin(12, 1, 2), F.lit(WINTER))
            .when(m.isin(3, 4, 5), F.lit(SPRING))
            .when(m.isin(6, 7, 8), F.lit(SUMMER))
            .when(m.isin(9, 10, 11), F.lit(AUTUMN)))


def weekday_fr(d: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS_FR])
    return F.element_at(names, F.dayofweek(d))


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar dimension's attributes of date ``d``.

    ``semaine_annee`` is the ISO week; ``annee`` stays the calendar year, so
    2024-12-30 is week 1 of 2024.
    """
    return [
        F.year(d).alias("annee"),
        F.month(d).alias("mois"),
        F.dayofmonth(d).alias("jour"),
        F.quarter(d).alias("trimestre"),
        F.weekofyear(d).alias("semaine_annee"),
        weekday_fr(d).alias("jour_semaine"),
        is_weekend(d).alias("est_weekend"),
        season(d).alias("saison"),
    ]


def yyyymmdd(d: Column) -> Column:
    """Integer yyyyMMdd of a date."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
