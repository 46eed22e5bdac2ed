"""Data-quality checks of the star: counts, orphans, grain, domains.

Each check is one or two aggregations over the fact, written so that a
clean warehouse gives zeros (or no rows) and a damaged one says where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.plans.warehouse import Star, star_for, table_counts


def _stack(rows: list[tuple[str, DataFrame]], name: str = "check_name"
           ) -> DataFrame:
    parts = [df.select(F.lit(label).alias(name), "nb") for label, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count(fact: DataFrame, dim: DataFrame, key: str,
                 null_is_orphan: bool) -> DataFrame:
    """Fact rows whose ``key`` is absent from ``dim`` (one-row count)."""
    missing = fact.select(key).join(dim.select(key), key, "left_anti")
    if not null_is_orphan:
        missing = missing.where(F.col(key).isNotNull())
    return missing.agg(F.count(F.lit(1)).alias("nb"))


def missing_foreign_keys(star: Star) -> DataFrame:
    """Orphan counts: calendar and station (NULL counts), alert (NULL ok)."""
    f = star.fact
    return _stack([
        ("temps", orphan_count(f, star.dim_temps, "id_temps", True)),
        ("station", orphan_count(f, star.dim_station, "id_station", True)),
        ("alerte", orphan_count(f, star.dim_alerte, "id_alerte", False))])


def grain_duplicates(star: Star) -> DataFrame:
    return (star.fact.groupBy("id_temps", "id_station")
            .agg(F.count(F.lit(1)).alias("nb"))
            .where(F.col("nb") > 1)
            .orderBy(F.desc("nb"), "id_temps", "id_station"))


def domain_violations(star: Star, t_max: int = 60, t_min: int = -50,
                      h_lo: int = 0, h_hi: int = 100) -> DataFrame:
    """Counts of out-of-domain temperatures and humidities, in one scan."""
    f = star.fact
    counts = f.agg(
        F.count_if((F.col("temperature_max") > t_max)
                   | (F.col("temperature_min") < t_min)).alias("t"),
        F.count_if((F.col("humidite_moyenne") < h_lo)
                   | (F.col("humidite_moyenne") > h_hi)).alias("h"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("temperature").alias("check_name"),
                 F.col("t").alias("nb")),
        F.struct(F.lit("humidite").alias("check_name"),
                 F.col("h").alias("nb")))).alias("c")).select("c.*")


# ------------------------------------------------------------ entry points


def table_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_counts(star_for(spark, source_dir), "nb")


def missing_foreign_keys_job(spark: SparkSession, source_dir: str
                             ) -> DataFrame:
    return missing_foreign_keys(star_for(spark, source_dir))


def grain_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return grain_duplicates(star_for(spark, source_dir))


def domain_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return domain_violations(star_for(spark, source_dir))
