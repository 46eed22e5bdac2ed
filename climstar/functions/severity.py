"""Alert severity labels, their ranks and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climstar.functions.text import equals_ignore_case, label_key

# Severity labels in rank order 0..3.
SEVERITIES = ["RAS", "Jaune", "Orange", "Rouge"]
# Precipitation types accepted by cleaning; anything else becomes "Aucune".
PRECIP_TYPES = ["Pluie", "Neige", "Grêle", "Aucune"]
DEFAULT_SEVERITY = "RAS"
DEFAULT_PRECIP_TYPE = "Aucune"
# Dashboard colour of each rank 0..3.
COLOURS = ["vert", "jaune", "orange", "rouge"]


def severity_rank(c: Column) -> Column:
    """RAS 0, Jaune 1, Orange 2, Rouge 3 ignoring case; anything else 0."""
    return (F.when(equals_ignore_case(c, "jaune"), 1)
            .when(equals_ignore_case(c, "orange"), 2)
            .when(equals_ignore_case(c, "rouge"), 3).otherwise(0))


def severity_key(c: Column) -> Column:
    """The severity label lower-cased (any other text lower-cased too)."""
    return label_key(c, SEVERITIES)


def precip_type_key(c: Column) -> Column:
    """The precipitation type lower-cased (any other text too)."""
    return label_key(c, PRECIP_TYPES)


def severity_label(rank: Column) -> Column:
    """Inverse of the rank: NULL or 0 RAS, 1 Jaune, 2 Orange, else Rouge."""
    return (F.when(rank.isNull() | (rank == 0), F.lit(SEVERITIES[0]))
            .when(rank == 1, F.lit(SEVERITIES[1]))
            .when(rank == 2, F.lit(SEVERITIES[2]))
            .otherwise(F.lit(SEVERITIES[3])))


def rank_colour(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in COLOURS]), rank + 1)
