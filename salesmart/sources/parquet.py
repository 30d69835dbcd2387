"""Parquet folders as sources and sinks."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet folder.

    ``partition_by`` names a column written as ``column=value`` sub-folders.
    ``single_file`` writes one data file per partition through a final
    one-partition shuffle, so the computation before it stays parallel;
    ``sort_by`` orders the rows inside that file.
    """

    path: str
    partition_by: str | None = None
    single_file: bool = False
    sort_by: tuple[Column, ...] = field(default=())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def _shape(self, df: DataFrame) -> DataFrame:
        if self.single_file:
            df = df.repartition(1)
            if self.sort_by:
                df = df.sortWithinPartitions(*self.sort_by)
        return df

    def _writer(self, df: DataFrame, mode: str):
        w = self._shape(df).write.mode(mode)
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        return w

    def create(self, df: DataFrame) -> None:
        """Write a new folder; fails if the folder already exists."""
        self._writer(df, "errorifexists").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Add rows; existing files stay and nothing is de-duplicated."""
        self._writer(df, "append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the folder's content, all partitions included."""
        self._writer(df, "overwrite").parquet(self.path)

    def replace_partition(self, df: DataFrame, value: date | str | int) -> None:
        """Replace one partition and keep the others.

        The rows are written straight into ``column=value``, so an empty
        result still replaces that partition, which a dynamic partition
        overwrite would leave untouched.
        """
        if not self.partition_by:
            raise ValueError("replace_partition needs partition_by")
        target = f"{self.path.rstrip('/')}/{self.partition_by}={value}"
        self._shape(df.drop(self.partition_by)).write.mode("overwrite").parquet(target)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        """The folder as a DataFrame, or None if it does not exist yet."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        try:
            return reader.parquet(self.path)
        except AnalysisException as exc:
            condition = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
            if condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def cursor_state(self, spark: SparkSession, column: str):
        """Greatest ``column`` and row count of the folder; None if it does not exist."""
        stored = self.read(spark)
        if stored is None:
            return None
        row = stored.agg(F.max(column).alias("mark"), F.count(F.lit(1)).alias("row_count")).first()
        return row["mark"], row["row_count"]
