"""Postal-code repair against a row-by-row version; the addresses are made up for the test."""

import re
import unicodedata
from collections import Counter

import pytest

from salesmart.plans.postal_repair import postal_code_repairs, repair_postal_codes
from salesmart.sources import ParquetFolder
from salesmart.tables import read_tables
from tests.conftest import data_dir

WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　-"


def good(code):
    return code is not None and re.fullmatch(r"[0-9]{6}", code) is not None


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    known = {(c, p) for c, p in rows if good(p) and c is not None}
    out = set()
    for (cust, code), n in Counter(rows).items():
        if good(code):
            continue
        fixed = source = None
        if code is not None:
            plain = "".join(str(unicodedata.decimal(x)) if unicodedata.category(x) == "Nd" else x for x in code if x not in WHITE_SPACE)
            near = {p for c, p in known if c == cust and one_error(plain, p)}
            if good(plain):
                fixed, source = plain, "spelling"
            elif len(near) == 1:
                fixed, source = near.pop(), "other address"
        out.add((cust, code, n, fixed, source))
    return out


ODD = [
    (1, "560001"), (1, "56001"), (1, "5600012"), (1, "56O001"), (1, "560002"), (1, "5600 01"), (1, "560-001"), (1, "５６０００１"), (1, "560001\n"),
    (2, "111111"), (2, "11111"), (2, "1111111"), (2, "11111"), (2, ""), (2, None), (2, "1111"), (3, "12345"), (None, "12345"), (None, "123456"), (None, "12-3456"),
    (4, "222222"), (4, "22222x"), (4, "𝟚22222"), (4, "22222　x"), (4, "x222222"),
]


@pytest.mark.parametrize("scale", [None, "sf0.01", "odd"])
def test_repairs_equal_a_row_by_row_version(spark, scale):
    ship_to = spark.createDataFrame(ODD, "cust_id bigint, postal_code string") if scale is None else read_tables(spark, data_dir(scale)).ship_to
    found = postal_code_repairs(ship_to).collect()
    rows = [(r["cust_id"], r["postal_code"]) for r in ship_to.select("cust_id", "postal_code").collect()]
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))


def test_repaired_table_keeps_every_address_and_the_old_code(spark, scratch):
    ship_to = read_tables(spark, data_dir("odd")).ship_to
    table = ParquetFolder(f"{scratch}/repaired")
    repair_postal_codes(ship_to, table)
    stored = table.read(spark)
    before = stored.selectExpr("cust_id", "coalesce(stored_code, postal_code) AS postal_code", "created_date", "inserted_at")
    assert before.exceptAll(ship_to.select(*before.columns)).count() == ship_to.select(*before.columns).exceptAll(before).count() == 0
    changed = stored.where("stored_code IS NOT NULL").collect()
    assert changed and all(good(r["postal_code"]) and not good(r["stored_code"]) for r in changed)
