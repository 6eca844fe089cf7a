"""Publishing KPI tables to the relational database that dashboards read.

Each table is replaced, not appended to: the JDBC writer truncates the target
and inserts the new rows, keeping the table's definition and grants. User and
password travel in the connection properties only, never in data or logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KPI_TABLES = ["daily_kpis", "hourly_kpis", "payment_kpis", "zone_kpis"]


def publish(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Replace the rows of `table` with those of df."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def publish_all(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> None:
    """Replace each named KPI table in the serving database."""
    for name, df in tables.items():
        publish(df, url, name, properties)


def read_back(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
