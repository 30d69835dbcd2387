"""The ten reports worked out row by row in plain Python, from what each one means."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")


def collected(tables) -> dict[str, list]:
    return {name: df.collect() for name, df in tables.as_dict().items()}


def _add(sums: dict, key, value) -> None:
    """Add to a total that stays None until it gets a value."""
    if value is not None:
        sums[key] = (sums.get(key) or 0) + value


def report_rows(name: str, data: dict[str, list], run_date: date) -> Counter:
    lines, customers, items = data["order_details"], data["customers"], data["catalog_items"]
    charged = [None if l.item_quantity is None or l.detail_unit_price is None else l.item_quantity * l.detail_unit_price for l in lines]
    buyer = {o.order_id: o.cust_id for o in data["order_headers"] if o.order_id is not None}
    category = {i.item_id: i.category for i in items}
    out: list[tuple] = []
    if name == "customer_order_count":
        per = Counter(buyer.get(l.order_id) for l in lines)
        out = [(c.cust_id, c.cust_name, per[c.cust_id]) for c in customers]
    elif name == "customer_order_total":
        totals: dict = {}
        for l, money in zip(lines, charged, strict=True):
            _add(totals, buyer.get(l.order_id), money)
        out = [(c.cust_id, c.cust_name, totals.get(c.cust_id)) for c in customers]
    elif name in ("item_quantity", "item_list_amount"):
        units: dict = {}
        for l in lines:
            _add(units, l.item_id, l.item_quantity)
        for i in items:
            n = units.get(i.item_id)
            value = n if name == "item_quantity" else None if n is None or i.unit_price is None else n * i.unit_price
            out.append((i.item_id, i.item_description, value))
    elif name in ("category_quantity", "category_amount"):
        sums = dict.fromkeys(category.values())
        for l, money in zip(lines, charged, strict=True):
            if l.item_id in category:
                _add(sums, category[l.item_id], l.item_quantity if name == "category_quantity" else money)
        out = list(sums.items())
    elif name == "salesperson_commission":
        seller = {c.cust_id: c.salesman_id for c in customers}
        totals = defaultdict(lambda: None)
        for l, money in zip(lines, charged, strict=True):
            _add(totals, seller.get(buyer.get(l.order_id)), money)
        for s in data["salesperson"]:
            total = totals[s.salesman_id]
            out.append((s.salesman_id, total, None if total is None else (total / 10).quantize(CENT, ROUND_HALF_UP)))
    elif name in ("unsold_items", "customers_without_ship_to"):
        # One unknown id among those excluded leaves every row undecided, so none is reported.
        if name == "unsold_items":
            rows, taken = [(i.item_id, i.item_description) for i in items], {l.item_id for l in lines}
        else:
            rows, taken = [(c.cust_id, c.cust_name) for c in customers], {s.cust_id for s in data["ship_to"]}
        out = [] if None in taken else [r for r in rows if r[0] not in taken]
    elif name == "invalid_postal_codes":
        names = {c.cust_id: c.cust_name for c in customers}
        bad = [s.cust_id for s in data["ship_to"] if s.postal_code is not None and len(s.postal_code) != 6]
        out = [(c, names[c]) for c in bad if c in names]
    return Counter((*row, run_date) for row in out)
