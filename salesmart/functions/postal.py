"""Postal-code checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid code: exactly six ASCII digits, nothing around them.  \A and \z
# anchor the whole string; '$' would also accept a trailing newline.
SIX_ASCII_DIGITS = r"\A[0-9]{6}\z"


def is_six_ascii_digits(code: Column | str) -> Column:
    """True for exactly six characters 0-9; NULL for a NULL code."""
    c = F.col(code) if isinstance(code, str) else code
    return c.rlike(SIX_ASCII_DIGITS)


def all_ascii_digits(code: Column | str) -> Column:
    """True for a non-empty code made only of 0-9; NULL for a NULL code."""
    c = F.col(code) if isinstance(code, str) else code
    return c.rlike(r"\A[0-9]+\z")
