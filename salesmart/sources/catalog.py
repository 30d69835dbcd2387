"""Tables of the session catalog as sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CatalogTable:
    """A managed table in the session catalog, addressed as ``[schema.]table``."""

    qualified_name: str

    @property
    def name(self) -> str:
        return self.qualified_name.rsplit(".", 1)[-1]

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").saveAsTable(self.qualified_name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table: drop and recreate it with the rows."""
        df.write.mode("overwrite").saveAsTable(self.qualified_name)

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        if not spark.catalog.tableExists(self.qualified_name):
            return None
        return spark.table(self.qualified_name)

    def cursor_state(self, spark: SparkSession, column: str):
        """Greatest ``column`` and row count of the table; None if it does not exist."""
        stored = self.read(spark)
        if stored is None:
            return None
        row = stored.agg(F.max(column).alias("mark"), F.count(F.lit(1)).alias("row_count")).first()
        return row["mark"], row["row_count"]
