"""Data-quality checks on the source tables.

They find the rows that make report totals disagree: lines of unknown orders
or items, customers of unknown salespeople, orders without lines, double
inserts and malformed postal codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.postal import all_ascii_digits
from salesmart.operators import anti_join, split_hot_key_join
from salesmart.tables import REQUIRED_COLUMNS, SalesTables

LINE_COLUMNS = ("order_id", "item_id", "item_quantity", "detail_unit_price", "created_date", "inserted_at")


def orphan_order_lines(t: SalesTables) -> DataFrame:
    """Lines whose order id is NULL or matches no order header, repeats kept.

    An order with a huge number of lines is checked against a broadcast of
    the few hot order ids instead of sending all its lines to one task.
    """
    return split_hot_key_join(t.order_details, t.order_headers, "order_id", "left_anti")


def lines_with_unknown_item(t: SalesTables) -> DataFrame:
    """Lines whose item id is NULL or matches no catalogue item, repeats kept.

    One item can sit on a large share of all lines, so hot item ids are
    checked against a broadcast of their few catalogue keys.
    """
    return split_hot_key_join(t.order_details, t.catalog_items, "item_id", "left_anti")


def customers_with_unknown_salesperson(t: SalesTables) -> DataFrame:
    """Customers whose non-NULL salesperson id matches no salesperson."""
    assigned = t.customers.where(F.col("salesman_id").isNotNull())
    return split_hot_key_join(assigned, t.salesperson, "salesman_id", "left_anti")


def orders_without_lines(t: SalesTables) -> DataFrame:
    """Order headers with no order line at all."""
    return anti_join(t.order_headers, t.order_details, "order_id")


def duplicate_order_lines(t: SalesTables) -> DataFrame:
    """Sets of identical line rows (NULL equals NULL) with at least two copies."""
    cols = [c for c in LINE_COLUMNS if c in t.order_details.columns]
    return t.order_details.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def postal_code_lengths(t: SalesTables) -> DataFrame:
    """Address rows per (code length in characters, all ASCII digits)."""
    return (
        t.ship_to.select(
            F.length("postal_code").alias("code_length"),
            all_ascii_digits("postal_code").alias("all_digits"),
        )
        .groupBy("code_length", "all_digits")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def required_columns_check(spark: SparkSession, t: SalesTables) -> DataFrame:
    """Per required column of each table: whether it is present and its type.

    Names match regardless of case.  Only schemas are read.
    """
    frames = t.as_dict()
    rows = []
    for table, columns in REQUIRED_COLUMNS.items():
        by_name = {f.name.lower(): f for f in frames[table].schema.fields}
        for column in columns:
            field = by_name.get(column.lower())
            rows.append((table, column, field is not None, field.dataType.simpleString() if field else None))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, data_type string")


class MissingColumns(ValueError):
    """A source table lacks a column the jobs need."""


def require_columns(t: SalesTables | dict[str, DataFrame]) -> None:
    """Stop when a source table lacks a required column.

    Accepts the six tables or any subset given as ``{name: DataFrame}``.
    """
    frames = t if isinstance(t, dict) else t.as_dict()
    missing = [
        f"{table}.{column}"
        for table, columns in REQUIRED_COLUMNS.items()
        if table in frames
        for column in columns
        if column.lower() not in {c.lower() for c in frames[table].columns}
    ]
    if missing:
        raise MissingColumns("missing required columns: " + ", ".join(missing))


def high_water_marks(t: SalesTables, cursor: str = "created_date") -> DataFrame:
    """Per table: greatest non-NULL cursor, row count and rows with a NULL cursor."""
    parts = [
        df.agg(
            F.max(cursor).alias("mark"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(cursor).isNull()).alias("null_cursor_rows"),
        ).select(F.lit(name).alias("table_name"), "mark", "rows", "null_cursor_rows")
        for name, df in t.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Check SQL (DuckDB) stating each result, over views named after the tables; tests compare with it.
ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_details od
WHERE od.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = od.order_id)
"""

LINES_WITH_UNKNOWN_ITEM_SQL = """
SELECT * FROM order_details od
WHERE od.item_id IS NULL OR NOT EXISTS (SELECT 1 FROM catalog_items i WHERE i.item_id = od.item_id)
"""

CUSTOMERS_WITH_UNKNOWN_SALESPERSON_SQL = """
SELECT * FROM customers c
WHERE c.salesman_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM salesperson s WHERE s.salesman_id = c.salesman_id)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.order_id = o.order_id)
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, item_id, item_quantity, detail_unit_price, created_date, inserted_at, COUNT(*) AS copies
FROM order_details
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

POSTAL_CODE_LENGTHS_SQL = """
SELECT CAST(length(postal_code) AS INTEGER) AS code_length,
       CASE WHEN postal_code IS NULL THEN NULL ELSE regexp_full_match(postal_code, '[0-9]+') END AS all_digits,
       COUNT(*) AS "rows"
FROM ship_to
GROUP BY ALL
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'salesperson' AS table_name, MAX(created_date) AS mark, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE created_date IS NULL) AS null_cursor_rows FROM salesperson
UNION ALL SELECT 'customers', MAX(created_date), COUNT(*), COUNT(*) FILTER (WHERE created_date IS NULL) FROM customers
UNION ALL SELECT 'catalog_items', MAX(created_date), COUNT(*), COUNT(*) FILTER (WHERE created_date IS NULL) FROM catalog_items
UNION ALL SELECT 'order_headers', MAX(created_date), COUNT(*), COUNT(*) FILTER (WHERE created_date IS NULL) FROM order_headers
UNION ALL SELECT 'order_details', MAX(created_date), COUNT(*), COUNT(*) FILTER (WHERE created_date IS NULL) FROM order_details
UNION ALL SELECT 'ship_to', MAX(created_date), COUNT(*), COUNT(*) FILTER (WHERE created_date IS NULL) FROM ship_to
"""

_REQUIRED_ROWS = ",\n    ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)

REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH required(table_name, column_name) AS (VALUES
    {_REQUIRED_ROWS}
), present AS (
  SELECT table_name, lower(column_name) AS column_name, data_type FROM information_schema.columns
)
SELECT r.table_name, r.column_name, p.column_name IS NOT NULL AS present,
       CASE WHEN p.data_type IS NULL THEN NULL
            WHEN p.data_type = 'VARCHAR' THEN 'string'
            WHEN p.data_type = 'INTEGER' THEN 'int'
            WHEN p.data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(p.data_type) END AS data_type
FROM required r LEFT JOIN present p ON p.table_name = r.table_name AND p.column_name = r.column_name
"""
