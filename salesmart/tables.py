"""The six source tables and the columns the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Source table names, in the order a full snapshot copies them.
SNAPSHOT_ORDER = ("customers", "order_headers", "catalog_items", "salesperson", "order_details", "ship_to")

# Columns each job needs, per source table.
REQUIRED_COLUMNS = {
    "customers": ("cust_id", "cust_name", "salesman_id", "created_date"),
    "salesperson": ("salesman_id", "created_date"),
    "catalog_items": ("item_id", "item_description", "category", "unit_price", "created_date"),
    "order_headers": ("order_id", "cust_id", "created_date"),
    "order_details": ("order_id", "item_id", "item_quantity", "detail_unit_price", "created_date"),
    "ship_to": ("cust_id", "postal_code", "created_date"),
}


TABLE_NAMES = ("salesperson", "customers", "catalog_items", "order_headers", "order_details", "ship_to")

# Further tables that some analyses read; loads and snapshots leave them alone.
OTHER_TABLES = ("order_salespersons", "shipments")


class SalesTables:
    """The six tables of the sales-order system, as DataFrames.

    ``customers.cust_id``, ``salesperson.salesman_id``,
    ``catalog_items.item_id`` and ``order_headers.order_id`` are keys: unique
    and never NULL.  ``order_details`` and ``ship_to`` have no key and may
    hold repeated rows.

    Tables may be given as DataFrames or read on first use through
    ``loader(name)``, so a job pays only for the tables it touches.  The
    tables of ``OTHER_TABLES`` are attributes too where the source has them.
    ``shared`` holds aggregates computed once for several jobs of one run,
    by name (see ``plans.facts.share_line_aggregates``).
    """

    __slots__ = ("_frames", "_loader", "shared")

    def __init__(self, *, shared: Mapping[str, DataFrame] | None = None, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - {*TABLE_NAMES, *OTHER_TABLES}
        missing = set(TABLE_NAMES) - set(frames)
        if unknown or missing and loader is None:
            raise TypeError("unknown or missing tables: " + ", ".join(sorted(unknown or missing)))
        self._frames = frames
        self._loader = loader
        self.shared = dict(shared or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES + OTHER_TABLES:
            raise AttributeError(name)
        frames = object.__getattribute__(self, "_frames")
        if name not in frames:
            frames[name] = object.__getattribute__(self, "_loader")(name)
        return frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, **frames: DataFrame) -> "SalesTables":
        """New tables with some frames replaced; shared aggregates are dropped."""
        return SalesTables(**{**self._frames, **frames}, loader=self._loader)

    def with_shared(self, **aggregates: DataFrame) -> "SalesTables":
        return SalesTables(**self._frames, shared={**self.shared, **aggregates}, loader=self._loader)

    def register_views(self, suffix: str = "") -> None:
        """Name each table as a temporary view for SQL."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name + suffix)


def read_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The six tables of ``folder/<table>.parquet``, each read on first use."""
    base = folder.rstrip("/")
    return SalesTables(loader=lambda name: spark.read.parquet(f"{base}/{name}.parquet"))
