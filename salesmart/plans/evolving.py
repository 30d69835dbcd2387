"""A stored table that keeps loading while the columns of its source change.

Every load is a folder of its own with the columns that the source had then.
A log names the folders and their schemas, and reading brings all of them to
one schema: names match whatever their case, a column that a load lacked is
NULL there, and a type is the widest that any load had.  Earlier loads are
never rewritten.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.marks import high_water_mark, rows_after
from salesmart.sources import ParquetFolder

LOG = logging.getLogger(__name__)
LOADS = "load int, folder string, columns string"

_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


class IncompatibleColumn(ValueError):
    """A source column's new type cannot hold the values already stored."""


def can_hold(new: T.DataType, stored: T.DataType) -> bool:
    """Whether every value of the type ``stored`` is exactly one of the type ``new``."""
    if new == stored:
        return True
    digits, held = _DIGITS.get(type(new)), _DIGITS.get(type(stored))
    if digits and held:
        return digits > held
    if isinstance(new, T.DecimalType):
        scale = stored.scale if isinstance(stored, T.DecimalType) else 0
        held = stored.precision - scale if isinstance(stored, T.DecimalType) else held
        return held is not None and new.scale >= scale and new.precision - new.scale >= held
    if isinstance(new, T.DoubleType):
        return isinstance(stored, T.FloatType) or (held or 99) <= 10
    return isinstance(new, T.FloatType) and (held or 99) <= 5


@dataclass(frozen=True)
class Load:
    """What one load did; ``changes`` lists ``(column, change, stored, found)``."""

    number: int
    mark: object
    rows: int
    changes: tuple[tuple[str, str, str | None, str | None], ...]


@dataclass(frozen=True)
class EvolvingTable:
    """The loads of one source table under ``root``."""

    root: str

    def _log(self) -> ParquetFolder:
        return ParquetFolder(f"{self.root.rstrip('/')}/_loads")

    def _loads(self, spark: SparkSession) -> list[tuple[int, str, T.StructType]]:
        log = self._log().read(spark, T._parse_datatype_string(LOADS))
        rows = log.orderBy("load").collect() if log is not None else []
        return [(r["load"], r["folder"], T.StructType.fromJson(json.loads(r["columns"]))) for r in rows]

    @staticmethod
    def _merged(schemas: list[T.StructType]) -> dict[str, T.StructField]:
        """The columns of all loads by lower-case name, each with its first spelling and its widest type."""
        out: dict[str, T.StructField] = {}
        for field in (f for schema in schemas for f in schema):
            known = out.setdefault(field.name.lower(), field)
            if can_hold(field.dataType, known.dataType):
                out[field.name.lower()] = T.StructField(known.name, field.dataType)
        return out

    def changes(self, spark: SparkSession, source: DataFrame) -> tuple[tuple[str, str, str | None, str | None], ...]:
        """How the source's columns differ from those of the last load, with the types stored and found.

        Raises :class:`IncompatibleColumn` when a type cannot hold what any
        load has stored.
        """
        loads = self._loads(spark)
        if not loads:
            return ()
        stored = self._merged([schema for *_, schema in loads])
        last = {f.name.lower(): f for f in loads[-1][2]}
        found = {f.name.lower(): f for f in source.schema}
        out = []
        for name, field in found.items():
            kind, before = field.dataType.simpleString(), stored.get(name)
            if before is not None and not can_hold(field.dataType, before.dataType):
                raise IncompatibleColumn(f"{field.name} is {kind} now and cannot hold the stored {before.dataType.simpleString()}")
            if name not in last:
                out.append((field.name, "added", None, kind))
            elif field.dataType != last[name].dataType:
                out.append((field.name, "type", last[name].dataType.simpleString(), kind))
            if name in last and field.name != last[name].name:
                out.append((field.name, "spelling", last[name].name, field.name))
        out += [(f.name, "missing", f.dataType.simpleString(), None) for name, f in last.items() if name not in found]
        common = [n for n in last if n in found]
        if common != [n for n in found if n in last]:
            out.append(("*", "order", ", ".join(common), ", ".join(n for n in found if n in last)))
        return tuple(out)

    def load(self, source: DataFrame, cursor: str = "created_date") -> Load:
        """Append the source rows dated after the greatest stored date.

        With no stored date, every dated row is appended, or every row if
        nothing is stored.  Changed columns are logged; one that cannot hold
        the stored values stops the load before anything is written.
        """
        spark = source.sparkSession
        found = self.changes(spark, source)
        for change in found:
            LOG.warning("%s: column %s: %s (stored %s, found %s)", self.root, *change)
        number = len(self._loads(spark)) + 1
        stored = self.read(spark)
        mark = None if stored is None else high_water_mark(stored, cursor)
        empty = stored is None or stored.isEmpty()
        folder = ParquetFolder(f"{self.root.rstrip('/')}/load-{number:05d}-{uuid.uuid4().hex[:8]}")
        folder.create(rows_after(source, mark, cursor, "all" if empty else "dated"))
        # A load that stops before this line leaves a folder that no reader sees.
        self._log().append(spark.createDataFrame([(number, folder.path, source.schema.json())], LOADS))
        return Load(number, mark, folder.read(spark, source.schema).count(), found)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All loads as one table, with the number of its ``load`` beside each row; None if nothing is stored."""
        loads = self._loads(spark)
        if not loads:
            return None
        columns = self._merged([schema for *_, schema in loads])
        parts = []
        for number, folder, schema in loads:
            own = {f.name.lower(): f.name for f in schema}
            values = [(F.col(f"`{own[n]}`") if n in own else F.lit(None)).cast(f.dataType).alias(f.name) for n, f in columns.items()]
            parts.append(spark.read.schema(schema).parquet(folder).select(F.lit(number).alias("load"), *values))
        return reduce(DataFrame.unionByName, parts)
