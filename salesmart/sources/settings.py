"""Source tables and databases that a session's settings name.

A job's source is a folder of Parquet files or the JDBC URL of a database.
Settings under ``spark.salesmart.jdbc.`` tell how to connect and read, so that
passwords can stay in a protected properties file:

    option.<name>            a connection property (user, password, driver, ...)
    table.<name>             the table's name in the database, where it differs
    partition_column.<name>  a numeric or date column to read the table by, in parallel ranges
    partitions               the number of those ranges
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesmart.sources.jdbc import jdbc_tables
from salesmart.tables import SalesTables, read_tables

PREFIX = "spark.salesmart.jdbc."


def jdbc_settings(spark: SparkSession, kind: str) -> dict[str, str]:
    """The settings of one kind by name: ``option``, ``table`` or ``partition_column``."""
    start = f"{PREFIX}{kind}."
    return {key[len(start) :]: value for key, value in spark.conf.getAll.items() if key.startswith(start)}


def source_tables(spark: SparkSession, source: str) -> SalesTables:
    """The tables of a folder, or of a database when ``source`` is a JDBC URL; each is read on first use."""
    if not source.startswith("jdbc:"):
        return read_tables(spark, source)
    return jdbc_tables(
        spark,
        source,
        jdbc_settings(spark, "option"),
        names=jdbc_settings(spark, "table"),
        partition_columns=jdbc_settings(spark, "partition_column"),
        num_partitions=int(spark.conf.get(f"{PREFIX}partitions", "1")),
    )
