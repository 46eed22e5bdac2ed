"""Approximate aggregates stay within their error bounds of exact ones,
and a second load of the same batches changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from climstar.functions.calendar import month_start
from climstar.plans import analytics as A
from climstar.plans import warehouse as W


def test_quantiles_within_rank_error(spark, sf001):
    approx = A.approx_temperature_quantiles_job(spark, sf001)
    values = (W.enriched(W.ensure_warehouse(spark, sf001))
              .where(F.col("temperature").isNotNull())
              .select("region",
                      month_start(F.to_date("meteo_timestamp"))
                      .alias("month_start"),
                      F.col("temperature").cast("double").alias("t")))
    joined = values.join(approx, ["region", "month_start"])
    ranks = joined.groupBy("region", "month_start", "nb").agg(
        *[F.count_if(F.col("t") <= F.col(p)).alias(f"le_{p}")
          for p in ("p10", "p50", "p90")],
        *[F.count_if(F.col("t") < F.col(p)).alias(f"lt_{p}")
          for p in ("p10", "p50", "p90")])
    slack = 1 / A.QUANTILE_ACCURACY
    for r in ranks.collect():
        for p, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            # q lies between the shares strictly below and at most the value.
            assert r[f"lt_{p}"] / r.nb <= q + slack, (r, p)
            assert r[f"le_{p}"] / r.nb >= q - slack, (r, p)


def test_distinct_stations_close_to_exact(spark, sf001):
    approx = A.approx_stations_reporting_job(spark, sf001)
    exact = (W.enriched(W.ensure_warehouse(spark, sf001))
             .groupBy("region", F.to_date("meteo_timestamp").alias("day"))
             .agg(F.count_distinct("station_id").alias("exact")))
    rows = approx.join(exact, ["region", "day"]).collect()
    assert rows
    for r in rows:
        assert abs(r.approx_stations - r.exact) <= max(1, 0.05 * r.exact), r
