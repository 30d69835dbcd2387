"""A lasting copy of the sales tables: snapshot, deltas, repairs, and the reports published from them.

A warehouse lives in a folder and a database that its user names.  Every run
starts only from what earlier runs stored there: the mark of a load is the
greatest date in the stored rows, a repair compares the source with the stored
rows, and reports read the snapshot and the deltas, never the source.

    <folder>/snapshot/<table>      the first copy of each table
    <folder>/<table>_filtered      rows appended later, also in a database table of that name
    <folder>/reports/<report>      the published reports
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.dates import utc_day
from salesmart.plans import publishing
from salesmart.plans.loads import LOADS, LOADS_BY_TABLE, LoadSpec, full_snapshot, incremental_load, load_sinks
from salesmart.plans.quality import require_columns
from salesmart.sources import ParquetFolder
from salesmart.sources.publish import fix
from salesmart.tables import SalesTables

RUN_SUMMARY = "table_name string, mark date, rows_appended bigint, rows_stored bigint"


def _day(df: DataFrame, cursor: str) -> Column:
    return utc_day(cursor) if isinstance(df.schema[cursor].dataType, T.TimestampType) else F.col(cursor).cast("date")


def differing_days(source: DataFrame, stored: DataFrame, cursor: str = "created_date") -> DataFrame:
    """The days of ``cursor`` on which two tables do not hold the same bag of rows.

    Each day is summed up by its number of rows and the sums of the halves of
    two row hashes; halves with a sign stay small when they are added up as
    long integers.  The result has one row for each calendar day at most,
    whatever the size of the tables, and is computed once.
    """

    def days(df: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), *source.columns) for seed in (0, 1)]
        halves = [half for h in hashes for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
        return df.select(_day(source, cursor).alias("day"), F.lit(sign).alias("n"), *((half * sign).alias(f"h{i}") for i, half in enumerate(halves)))

    sums = ("n", "h0", "h1", "h2", "h3")
    by_day = days(source, 1).unionByName(days(stored, -1)).groupBy("day").agg(*(F.sum(c).alias(c) for c in sums))
    return fix(by_day.where(" OR ".join(f"{c} <> 0" for c in sums)).select("day"))


def missing_rows(source: DataFrame, stored: DataFrame, cursor: str = "created_date") -> DataFrame:
    """The rows of ``source`` that ``stored`` lacks, as bags: a row twice in the source and once stored is lacking once.

    Only the days on which the two tables differ are compared row by row, so a
    table that lacks a few late rows is not shuffled whole.
    """
    differing = F.broadcast(differing_days(source, stored, cursor))

    def on_those_days(df: DataFrame) -> DataFrame:
        return df.join(differing, _day(source, cursor).eqNullSafe(differing["day"]), "left_semi")

    return on_those_days(source).exceptAll(on_those_days(stored.select(*source.columns)))


@dataclass(frozen=True)
class Warehouse:
    """Where the copy is kept; ``database`` gives the database table of a name."""

    folder: str
    database: Callable[[str], object]

    def _snapshot(self, table: str) -> ParquetFolder:
        return ParquetFolder(f"{self.folder.rstrip('/')}/snapshot/{table}")

    def _sinks(self, table: str) -> list:
        return load_sinks(LOADS_BY_TABLE[table], self.folder, self.database)

    def _with_snapshot(self, spark: SparkSession, table: str, sink, schema: T.StructType | None = None) -> DataFrame | None:
        parts = [p for p in (self._snapshot(table).read(spark, schema), sink.read(spark, schema)) if p is not None]
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def stored(self, spark: SparkSession, table: str) -> DataFrame:
        """All stored rows of a table: the snapshot and every delta appended since."""
        folder = next(s for s in self._sinks(table) if isinstance(s, ParquetFolder))
        found = self._with_snapshot(spark, table, folder)
        if found is None:
            raise LookupError(f"nothing is stored for {table} in {self.folder}")
        return found

    def holds_rows(self, spark: SparkSession) -> bool:
        """Whether anything is stored yet."""
        return any(self._snapshot(spec.table).read(spark) is not None for spec in LOADS)

    def tables(self, spark: SparkSession) -> SalesTables:
        """The stored tables, each read on first use."""
        return SalesTables(loader=lambda name: self.stored(spark, name))

    def take_snapshot(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Copy the sources whole into new folders; an existing snapshot stops the run."""
        require_columns(sources)
        spark = next(iter(sources.values())).sparkSession
        counts = full_snapshot(spark, sources, f"{self.folder.rstrip('/')}/snapshot")
        return counts.select("table_name", F.lit(None).cast("date").alias("mark"), F.col("row_count").alias("rows_appended"), F.col("row_count").alias("rows_stored"))

    def load(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Append the source rows dated after the greatest stored date, to the folder and the database.

        With no stored date, every dated row is appended, or every row if
        nothing is stored.
        """
        def new_rows(spec: LoadSpec, source: DataFrame, snapshot: DataFrame):
            spark, sinks = source.sparkSession, self._sinks(spec.table)
            # The snapshot is read once, for its greatest date and its size.
            latest, held = snapshot.agg(F.max("created_date"), F.count(F.lit(1))).first()
            dates = spark.range(0, 1, 1, 1).select(F.lit(latest).cast(source.schema["created_date"].dataType).alias("created_date"))
            result = incremental_load(source, dates, sinks, table=spec.table, on_empty="dated" if held else "all")
            deltas = next(s for s in sinks if isinstance(s, ParquetFolder)).read(spark, source.schema)
            return result.mark, result.rows_appended, held + deltas.count()

        return self._run(sources, new_rows)

    def repair(self, sources: dict[str, DataFrame]) -> DataFrame:
        """Append what the loads missed, so that the stored rows equal the source rows.

        Late rows carry dates before the mark and some rows have no date, so
        no mark finds them.  The source is compared once when folder and
        database hold the same deltas; one that an interrupted load left
        behind is compared on its own and catches up as well.
        """
        def lacking(spec: LoadSpec, source: DataFrame, _snapshot: DataFrame):
            spark, sinks = source.sparkSession, self._sinks(spec.table)
            deltas = [sink.read(spark, source.schema) for sink in sinks]
            alike = all(d is None for d in deltas) or all(d is not None for d in deltas) and differing_days(*deltas).isEmpty()
            rows, appended = None, {}
            for sink in sinks:
                if rows is None or not alike:
                    have = self._with_snapshot(spark, spec.table, sink, source.schema)
                    rows = fix(source if have is None else missing_rows(source, have))
                appended[isinstance(sink, ParquetFolder)] = rows.count()
                sink.append(rows)
            return None, appended[True], self.stored(spark, spec.table).count()

        return self._run(sources, lacking)

    def _run(self, sources: dict[str, DataFrame], step: Callable) -> DataFrame:
        """One step for every table in load order; the first failure stops the run and keeps earlier tables' rows.

        A step returns its mark, the rows that it appended and the rows stored after it.
        """
        require_columns(sources)
        spark = next(iter(sources.values())).sparkSession
        summary = []
        for spec in LOADS:
            if spec.table in sources:
                source = sources[spec.table]
                snapshot = self._snapshot(spec.table).read(spark, source.schema)
                summary.append((spec.table, *step(spec, source, source.limit(0) if snapshot is None else snapshot)))
        return spark.createDataFrame(summary, RUN_SUMMARY)

    def publish(self, spark: SparkSession, run_date: date) -> DataFrame:
        """Compute the ten reports from the stored tables and publish them; rows for each report."""
        return publishing.run_reports(spark, self.tables(spark), run_date, f"{self.folder.rstrip('/')}/reports", self.database)


