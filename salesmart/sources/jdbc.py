"""Relational database tables over JDBC."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart.tables import SalesTables


# SQL states for "no such table": PostgreSQL; MySQL and SQL Server; Derby and DB2.
MISSING_TABLE_STATES = {"42P01", "42S02", "42X05", "42704"}
# Oracle reports many errors under one state and tells them apart by number.
MISSING_TABLE_CODES = {("42000", 942)}


def is_missing_table(error: BaseException) -> bool:
    """Whether a database error, or one that caused it, says that the table does not exist."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        name = cause.getClass().getName()
        if "SQL" in name and "spark" not in name:
            state, code = cause.getSQLState(), cause.getErrorCode()
            return state in MISSING_TABLE_STATES or (state, code) in MISSING_TABLE_CODES
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached through Spark's JDBC source.

    A plain JDBC read is one task over one connection.  Give
    ``partition_column`` (numeric, date or timestamp) and ``num_partitions``
    to read in parallel ranges; the bounds are taken from the table with one
    ``min``/``max`` query when not given.  ``fetchsize`` sets rows per round
    trip.  Filters on literal values are pushed into the database's WHERE.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    num_partitions: int = 1
    lower_bound: object = None
    upper_bound: object = None
    fetchsize: int = 10_000
    batchsize: int = 10_000

    @property
    def name(self) -> str:
        return self.table

    def _options(self) -> dict:
        return {**self.properties, "url": self.url, "fetchsize": str(self.fetchsize), "batchsize": str(self.batchsize)}

    def bounds(self, spark: SparkSession) -> tuple:
        """Least and greatest ``partition_column``, read with one small query."""
        c = self.partition_column
        row = (
            spark.read.format("jdbc")
            .options(**self._options())
            .option("query", f"SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {self.table}")
            .load()
            .first()
        )
        return row["lo"], row["hi"]

    def read_options(self, spark: SparkSession | None = None) -> dict:
        opts = {**self._options(), "dbtable": self.table}
        if self.partition_column and self.num_partitions > 1:
            lo, hi = self.lower_bound, self.upper_bound
            if lo is None or hi is None:
                lo, hi = self.bounds(spark)
            if lo is not None and hi is not None:
                opts.update(
                    partitionColumn=self.partition_column,
                    lowerBound=str(lo),
                    upperBound=str(hi),
                    numPartitions=str(self.num_partitions),
                )
        return opts

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        """The table as a DataFrame, or None if it does not exist yet."""
        try:
            return spark.read.format("jdbc").options(**self.read_options(spark)).load()
        except Exception as exc:
            if is_missing_table(exc):
                return None
            raise

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._options(), dbtable=table).mode(mode).save()

    def _connection(self, spark: SparkSession):
        """A connection of the driver program, made as Spark's own JDBC source makes them."""
        jvm = spark._jvm
        options = jvm.java.util.HashMap()
        for name, value in {**self._options(), "dbtable": self.table}.items():
            options.put(name, value)
        settings = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(options))
        return self._dialect(spark).createConnectionFactory(settings).apply(-1)

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def append(self, df: DataFrame) -> None:
        """Add rows: all of them or none.

        A half-written append would raise the table's mark, and the next load
        would skip the rest.  Spark commits once per partition, so the tasks
        write in parallel to a new staging table, and one transaction then
        moves its rows inside the database.  The staging table is dropped
        whether or not that succeeds.
        """
        spark = df.sparkSession
        self._write(df.limit(0), self.table, "append")  # creates the table if it does not exist
        staging = f"{self.table}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(self._dialect(spark).quoteIdentifier(c) for c in df.columns)
        try:
            self._write(df, staging, "errorifexists")
            self._run(spark, f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}")
        finally:
            self._run(spark, f"DROP TABLE IF EXISTS {staging}")

    def _run(self, spark: SparkSession, statement: str) -> None:
        """Run one statement in a transaction of its own."""
        connection = self._connection(spark)
        try:
            connection.setAutoCommit(False)
            try:
                connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        finally:
            connection.close()

    def overwrite(self, df: DataFrame) -> None:
        """Drop, recreate and fill the table."""
        self._write(df, self.table, "overwrite")

    def cursor_state(self, spark: SparkSession, column: str):
        """Greatest ``column`` and row count, computed by the database in one query.

        Returns None when the table does not exist yet.
        """
        query = f"SELECT MAX({column}) AS mark, COUNT(*) AS row_count FROM {self.table}"
        try:
            row = spark.read.format("jdbc").options(**self._options()).option("query", query).load().first()
        except Exception as exc:
            if is_missing_table(exc):
                return None
            raise
        return row["mark"], row["row_count"]


def jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict,
    names: dict[str, str] | None = None,
    partition_columns: dict[str, str] | None = None,
    num_partitions: int = 1,
) -> SalesTables:
    """The six source tables read from a database, each on first use.

    ``names`` maps a table name (``customers``, ``order_headers``, ...) to
    its name in the database when they differ.  ``partition_columns`` names
    a numeric or date column per table to read in ``num_partitions``
    parallel ranges.  Filters such as a load's cursor comparison are pushed
    into each table's query.
    """
    names = names or {}
    partition_columns = partition_columns or {}

    def load(name: str) -> DataFrame:
        table = JdbcTable(
            url,
            names.get(name, name),
            properties,
            partition_column=partition_columns.get(name),
            num_partitions=num_partitions if name in partition_columns else 1,
        )
        return table.read(spark)

    return SalesTables(loader=load)
