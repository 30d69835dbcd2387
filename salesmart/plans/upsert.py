"""A keyed table kept as immutable Parquet versions, merged batch by batch.

Each merge writes the whole new state into a new, uniquely named folder and
then records the version and folder in a small log; readers take the newest
logged version.  A merge that stops before logging leaves an unlogged folder
that no reader ever sees, so readers never see half a merge, and no merge
removes anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import latest_per_key
from salesmart.sources import ParquetFolder

_LOG_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("folder", T.StringType())])


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``; ``rank()`` orders candidates, least wins."""

    root: str
    key: str
    rank: callable

    def _log(self) -> ParquetFolder:
        return ParquetFolder(f"{self.root.rstrip('/')}/_versions")

    def _current(self, spark: SparkSession) -> tuple[int, str | None]:
        log = self._log().read(spark, _LOG_SCHEMA)
        if log is None:
            return 0, None
        row = log.orderBy(F.col("version").desc()).first()
        return (row["version"], row["folder"]) if row else (0, None)

    def current_version(self, spark: SparkSession) -> int:
        return self._current(spark)[0]

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame | None:
        version, folder = self._current(spark)
        if version == 0:
            return None
        return ParquetFolder(folder).read(spark, schema)

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` into the table: new keys are inserted, a better row replaces the stored one.

        Rows with a NULL key are not stored.  Returns the new version number.
        """
        spark = batch.sparkSession
        version = self.current_version(spark)
        stored = self.read(spark, batch.schema)
        candidates = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
        merged = latest_per_key(candidates, self.key, self.rank()).select(*batch.columns)
        folder = f"{self.root.rstrip('/')}/version-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        ParquetFolder(folder).create(merged)
        self._log().append(spark.createDataFrame([(version + 1, folder)], _LOG_SCHEMA))
        return version + 1


def latest_address_rank() -> list[Column]:
    """Order of delivery-address rows: latest insert, then latest date (NULL lowest), then least code (NULL last)."""
    return [
        -F.unix_micros("inserted_at"),
        F.col("created_date").isNull(),
        -F.unix_date("created_date"),
        F.col("postal_code").isNull(),
        F.col("postal_code"),
    ]
