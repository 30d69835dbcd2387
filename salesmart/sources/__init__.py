"""Where tables come from and where results go: Parquet folders, catalog tables, JDBC."""

from salesmart.sources.catalog import CatalogTable
from salesmart.sources.jdbc import JdbcTable, jdbc_tables
from salesmart.sources.parquet import ParquetFolder
from salesmart.sources.publish import fix, publish

__all__ = ["CatalogTable", "JdbcTable", "ParquetFolder", "fix", "jdbc_tables", "publish"]
