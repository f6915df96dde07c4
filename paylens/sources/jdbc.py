"""Extracts from a relational payment store over JDBC.

Both readers push work into the database: the column list and the status
predicate travel in the generated SQL, and a numeric column splits the
read into parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schemas import PAYMENT_COLUMNS


def jdbc_filtered_extract(spark: SparkSession, url: str, table: str, properties: dict,
                          columns: list[str] | None = None, status: str = "completed",
                          partition_column: str | None = None, lower_bound: int | None = None,
                          upper_bound: int | None = None, num_partitions: int = 1,
                          fetch_size: int = 10_000) -> DataFrame:
    """Named columns of the rows with ``status``; the filter and projection are pushed down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size).options(**properties)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load().select(*(columns or PAYMENT_COLUMNS)).where(F.col("status") == status)


def jdbc_table_snapshot(spark: SparkSession, url: str, table: str, properties: dict,
                        fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of a table."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("fetchsize", fetch_size).options(**properties).load())
