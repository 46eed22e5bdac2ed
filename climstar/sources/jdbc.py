"""The star tables to and from an external relational database over JDBC.

Writes go through Spark's JDBC writer: each task opens its own connection
and inserts its rows in batches of ``batch_size``, committing per task, so
``num_partitions`` bounds the connections the database sees.  Reads split a
numeric key range into ``num_partitions`` parallel queries.

The database, its driver jar and its credentials are the caller's; nothing
here assumes a particular product beyond standard SQL types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climstar.plans.warehouse import Star

BATCH_SIZE = 10_000
NUM_PARTITIONS = 8

# The target tables of a star export.
STAR_TABLE_NAMES = ["dim_temps", "dim_station", "dim_alerte",
                    "fait_releves_climatiques"]


def write_table(df: DataFrame, url: str, table: str, properties: dict,
                mode: str = "append", batch_size: int = BATCH_SIZE,
                num_partitions: int = NUM_PARTITIONS) -> None:
    """Insert ``df`` into ``table``, ``batch_size`` rows per statement batch.

    ``mode="overwrite"`` truncates the table first (keeping its definition,
    indexes and grants) rather than dropping it.
    """
    options = dict(properties)
    options.update({"batchsize": str(batch_size),
                    "numPartitions": str(num_partitions),
                    "truncate": "true",
                    "isolationLevel": "READ_COMMITTED"})
    df.coalesce(num_partitions).write.jdbc(url, table, mode=mode,
                                           properties=options)


def export_star(star: Star, url: str, properties: dict,
                batch_size: int = BATCH_SIZE,
                num_partitions: int = NUM_PARTITIONS,
                prefix: str = "") -> None:
    """Replace the four star tables in the database with ``star``'s rows.

    Dimensions are written before the fact, so that foreign keys declared
    in the database hold at every commit.
    """
    for name, df in zip(STAR_TABLE_NAMES, (star.dim_temps, star.dim_station,
                                           star.dim_alerte, star.fact)):
        write_table(df, url, f"{prefix}{name}", properties, "overwrite",
                    batch_size, num_partitions)


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               num_partitions: int = NUM_PARTITIONS) -> DataFrame:
    """A database table as a DataFrame, read in ``num_partitions`` ranges of
    ``partition_column`` when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column,
                           lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions,
                           properties=properties)


def export_star_to_database(spark: SparkSession, source_dir: str, url: str,
                            properties: dict) -> Star:
    """Build (or bring up to date) the warehouse of ``source_dir`` and write
    its star to the database at ``url``; returns the star written."""
    from climstar.plans.warehouse import star_for
    star = star_for(spark, source_dir)
    export_star(star, url, properties)
    return star
