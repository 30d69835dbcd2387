"""Exact money arithmetic.

Prices are decimals, so products and sums stay exact.  Published amounts are
``decimal(18,2)``: wide enough for any realistic total and narrow enough for
databases that cannot store wider decimals without losing cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)

# Commission paid on a salesperson's revenue: ten percent.
COMMISSION_RATE = Decimal("0.1")


def line_revenue(quantity: str = "item_quantity", price: str = "detail_unit_price") -> Column:
    """Money charged on an order line: quantity times price; NULL if either is NULL."""
    return F.col(price) * F.col(quantity)


def as_amount(col: Column | str) -> Column:
    """Cast a sum to the published money type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(AMOUNT)


def commission(total: Column | str, rate: Decimal = COMMISSION_RATE) -> Column:
    """``total × rate`` rounded once to cents, halves away from zero.

    The rate is a decimal literal so the product stays decimal; a float rate
    would turn the amount into a double.
    """
    t = F.col(total) if isinstance(total, str) else total
    return F.round(t * F.lit(rate), 2).cast(AMOUNT)
