"""Relational databases over JDBC: partitioned reads, batched writes.

The database is the user's (the driver jar must be on the classpath); this
module only shapes the Spark reads and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, partitions: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table`` in batched inserts, one connection per task.

    ``partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode(mode).option("batchsize", batch_size).option("truncate", mode == "overwrite")
     .jdbc(url, table, properties=properties or {}))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 8) -> DataFrame:
    """Read ``table``, split into ``partitions`` parallel range queries on a
    numeric ``partition_column`` when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def export_overview(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    batch_size: int = 10_000) -> DataFrame:
    """Write the overview report to ``table`` and read it back in parallel
    partitions split on the year."""
    write_table(report, url, table, properties, batch_size)
    spark = report.sparkSession
    bounds = spark.read.jdbc(url, f"(SELECT MIN(year) AS lo, MAX(year) AS hi FROM {table}) b",
                             properties=properties or {}).first()
    if bounds is None or bounds["lo"] is None:
        return read_table(spark, url, table, properties)
    return read_table(spark, url, table, properties, "year", int(bounds["lo"]), int(bounds["hi"]) + 1)
