"""Tables that a job passes on through the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from climstar.session import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    This cuts the lineage: what follows survives lost executors without
    running the steps before it again, and sees one fixed set of rows.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/interim/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
