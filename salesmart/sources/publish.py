"""Sending one result to several sinks from one evaluation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from salesmart.session import checkpoint_root


def fix(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into the shared checkpoint folder and return that copy.

    Every later action reads the stored rows, so two sinks cannot differ
    because a source changed or the clock passed midnight between writes,
    and a lost executor costs a re-read of stored files, not a re-run of the
    plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(df: DataFrame, sinks: Iterable, mode: str = "append") -> DataFrame:
    """Write the same rows to each sink in order; returns the fixed rows.

    Sinks share no transaction: a failure after the first write leaves it in
    place, and a rerun must tell which sinks still lack the rows.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    fixed = fix(df)
    for sink in sinks:
        getattr(sink, mode)(fixed)
    return fixed
