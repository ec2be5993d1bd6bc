"""Text deliveries: odd text unchanged, unreadable times null."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from promolift.sources.tables import conform
from promolift.sources.text_orders import read_text_orders

COLUMNS = ["order_id", "customer_rk", "store_rk", "created_dttm", "paid_wo_bonuses_amt", "discount_amt", "promo_code"]


def _delivery(path, rows):
    with open(path / "part.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([COLUMNS, *rows])
    return f"file://{path}"


def test_text_comes_back_and_bad_times_do_not(spark, tmp_path):
    # Made-up records with awkward text and times.
    codes = ["a,b", ' "two" ', "line\nbreak", "back\\slash\\", "ПОДАРОК", " pad ", '"', "\\n"]
    times = {
        "2025-03-01": dt.datetime(2025, 3, 1), "2025-03-01T10:11:12.000013": dt.datetime(2025, 3, 1, 10, 11, 12, 13),
        "2025-03-01 10:11:12": dt.datetime(2025, 3, 1, 10, 11, 12), "2025-03-01 23:59:59.999999": dt.datetime(2025, 3, 1, 23, 59, 59, 999999),
        "2025-02-30 10:00:00": None, "2025-02-30": None, "unknown": None, "": None,
    }
    rows = [[i, f" {i}.0", 7, time, "0.1", "NaN", code] for i, (code, time) in enumerate(zip(codes, times, strict=True))]
    rows.append(["", "", "", "", "", "", ""])
    found = read_text_orders(spark, _delivery(tmp_path, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r["order_id"]: r for r in found}
    for i, (code, time) in enumerate(zip(codes, times, strict=True)):
        assert tuple(by_id[i]) == (i, f" {i}.0", 7, times[time], 0.1, None, code)
    assert tuple(by_id[None]) == (None,) * 7


def test_unreadable_amount_stops_the_job(spark, tmp_path):
    bad = _delivery(tmp_path, [[1, "5", 7, "2025-03-01", "12,50", "0", ""]])
    with pytest.raises(Exception, match="12,50"):
        read_text_orders(spark, bad).collect()
    # The same holds for tables whose columns are text.
    table = spark.createDataFrame([("1", "5", "7", "no time", "12.5", "0", None)], ", ".join(f"{c} string" for c in COLUMNS))
    assert conform(table, "raw_orders").collect()[0]["created_dttm"] is None
    with pytest.raises(Exception, match="12,50"):
        conform(table.replace("12.5", "12,50"), "raw_orders").collect()
