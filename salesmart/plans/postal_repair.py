"""Correct postal codes of delivery addresses where the right one can be told.

A wrong code is corrected when it becomes right without its white space and
hyphens and with digits of other scripts written as 0 to 9, or when exactly one
right code among the customer's other addresses is one typing error away.  Codes
are compared by keys that such an error leaves alone, so the addresses of a
customer with very many are never paired with each other.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.postal import is_six_ascii_digits
from salesmart.sources.publish import fix

# Every decimal digit of any script but ASCII, with its value.
_DIGITS = {c: str(unicodedata.decimal(c)) for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"}


def plain_code(code: Column | str) -> Column:
    """The code without white space and hyphens, with digits of any script written as 0 to 9."""
    bare = F.regexp_replace(code, r"[\p{IsWhite_Space}-]", "")
    return F.translate(bare, "".join(_DIGITS), "".join(_DIGITS.values()))


def _is_good(code: str) -> Column:
    return F.coalesce(is_six_ascii_digits(code), F.lit(False))


def _without(code: Column, i: Column, put: str = "") -> Column:
    return F.concat(F.substring(code, F.lit(1), i - 1), F.lit(put), F.substring(code, i + 1, F.length(code)))


def _error_keys(code: str) -> Column:
    """What a code shares with every other that differs by one inserted, deleted or replaced character.

    The code itself, the code without each of its characters, and the code
    with each character masked.  Two codes are one error apart when a masked
    form is common to both, or when one of them without a character is the
    other.
    """
    c = F.col(code)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    masked = F.transform(places, lambda i: F.struct(F.lit("replaced").alias("error"), _without(c, i, "\x00").alias("form")))
    shorter = F.transform(places, lambda i: F.struct(F.lit("longer").alias("error"), _without(c, i).alias("form")))
    return F.array_distinct(F.concat(masked, shorter, F.array(F.struct(F.lit("shorter").alias("error"), c.alias("form")))))


def postal_code_repairs(ship_to: DataFrame) -> DataFrame:
    """Each wrong or missing code of a customer: its number of ``rows``, the ``fixed_code`` and its ``source``.

    ``source`` is ``spelling``, ``other address``, or NULL where the customer
    must be asked.  NULL customers are corrected by spelling alone.
    """
    pairs = ship_to.groupBy("cust_id", "postal_code").agg(F.count(F.lit(1)).alias("rows")).withColumn("good", _is_good("postal_code"))
    wrong = fix(pairs.where(~F.col("good")).drop("good").withColumn("plain", plain_code("postal_code")).withColumn("spelled", _is_good("plain")))
    # The two sides name an error from their own end: what is longer on one is shorter on the other.
    asked = wrong.where("NOT spelled AND plain IS NOT NULL AND cust_id IS NOT NULL").select("cust_id", "plain").distinct()
    asked = asked.select("cust_id", "plain", F.explode(_error_keys("plain")).alias("key")).select("cust_id", "plain", "key.error", "key.form")
    known = pairs.where("good AND cust_id IS NOT NULL").select("cust_id", "postal_code", F.explode(_error_keys("postal_code")).alias("key"))
    other_end = F.when(F.col("key.error") == "longer", "shorter").when(F.col("key.error") == "shorter", "longer").otherwise("replaced")
    known = known.select("cust_id", F.col("postal_code").alias("known"), other_end.alias("error"), "key.form")
    # Least and greatest tell whether there is exactly one, whatever their number.
    near = asked.join(known, ["cust_id", "error", "form"]).groupBy("cust_id", "plain").agg(F.min("known").alias("low"), F.max("known").alias("high"))
    single = near.where("low = high").select("cust_id", "plain", "low")
    fixed = F.when(F.col("spelled"), F.col("plain")).otherwise(F.col("low"))
    source = F.when(F.col("spelled"), "spelling").when(F.col("low").isNotNull(), "other address")
    return wrong.join(single, ["cust_id", "plain"], "left").select("cust_id", "postal_code", "rows", fixed.alias("fixed_code"), source.alias("source"))


@dataclass(frozen=True)
class RepairedAddresses:
    repairs: DataFrame
    addresses: DataFrame


def repair_postal_codes(ship_to: DataFrame, table) -> RepairedAddresses:
    """Write all addresses to ``table`` with corrected codes in place and the code as it was in ``stored_code``.

    ``stored_code`` is NULL where nothing was corrected.  The customer and
    code of an address decide alone, so repeated addresses stay as many.
    """
    repairs = fix(postal_code_repairs(ship_to))
    fixes = repairs.where("fixed_code IS NOT NULL").select(F.col("cust_id").alias("_cust"), F.col("postal_code").alias("_code"), "fixed_code")
    joined = ship_to.join(fixes, F.col("cust_id").eqNullSafe(F.col("_cust")) & (F.col("postal_code") == F.col("_code")), "left")
    columns = [F.coalesce("fixed_code", "postal_code").alias("postal_code") if c == "postal_code" else F.col(c) for c in ship_to.columns]
    addresses = fix(joined.select(*columns, F.when(F.col("fixed_code").isNotNull(), F.col("postal_code")).alias("stored_code")))
    table.overwrite(addresses)
    return RepairedAddresses(repairs, addresses)
