"""Column expressions shared by the jobs; all built-in Spark functions."""

from salesmart.functions.dates import month_start, utc_day, utc_instant, week_start
from salesmart.functions.money import AMOUNT, as_amount, commission, line_revenue
from salesmart.functions.postal import is_six_ascii_digits

__all__ = [
    "AMOUNT",
    "as_amount",
    "commission",
    "line_revenue",
    "month_start",
    "week_start",
    "utc_day",
    "utc_instant",
    "is_six_ascii_digits",
]
