"""salesmart: sales-order loads and reports as Spark DataFrame jobs.

The library snapshots six operational tables (salespeople, customers, catalogue
items, order headers, order lines and delivery addresses) into Parquet, appends
new rows incrementally by a high-water mark, and computes the sales reports a
sales team reads: order counts and revenue per customer, units and money per
item and category, salesperson commission, unsold items and bad delivery
addresses.  Every job is a plan of built-in Spark operators so that Catalyst
and adaptive execution choose the physical strategy.
"""

from salesmart.tables import SalesTables, read_tables

__all__ = ["SalesTables", "read_tables"]
