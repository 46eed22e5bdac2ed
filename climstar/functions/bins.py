"""Bins of equal width."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN = "decimal(12,2)"


def bin_start(value: Column, width, origin=0) -> Column:
    """Where the bin of a value starts, bins of ``width`` being counted from ``origin``.

    A value on an edge belongs to the bin that starts there, also below the origin.
    Computed in decimals, so that edges are exact.
    """
    width, origin = Decimal(str(width)), Decimal(str(origin))
    if width <= 0:
        raise ValueError(f"the width of a bin must be above 0, not {width}")
    step, start = (F.lit(v).cast("decimal(10,2)") for v in (width, origin))
    return (F.floor((value.cast(BIN) - start) / step) * step + start).cast(BIN)
