"""Input tables of the corpus jobs, and tables passed on between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climstar.sources.interim import stored

__all__ = ["stored", "table"]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
