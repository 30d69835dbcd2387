"""Relational operators composed from built-in DataFrame operations."""

from salesmart.operators.antijoin import anti_join, not_in
from salesmart.operators.hotkeys import hot_keys, split_hot_key_join
from salesmart.operators.latest import latest_per_key
from salesmart.operators.marks import high_water_mark, rows_after
from salesmart.operators.running import running_total
from salesmart.operators.topk import top_k

__all__ = [
    "anti_join",
    "not_in",
    "hot_keys",
    "split_hot_key_join",
    "latest_per_key",
    "high_water_mark",
    "rows_after",
    "running_total",
    "top_k",
]
