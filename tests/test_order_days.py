"""The copy of order lines by day: refreshes, stops, and one-day reports that read one day."""

from __future__ import annotations

import pytest

from dukaflow.plans import sales
from dukaflow.sources import order_days
from dukaflow.sources.tables import Tables
from tests.builders import tables

DAY = "2018-01-01 00:00:00"


def _tables(spark, orders, lines):
    """Made-up orders ``(id, day)`` and lines ``(id, order, qty)``."""
    return tables(
        spark,
        sale_order=[{"id": i, "date_order": d, "create_date": DAY} for i, d in orders],
        sale_order_line=[{"id": i, "order_id": o, "product_uom_qty": q, "price_unit": 1} for i, o, q in lines],
    )


def _held(spark, root):
    return sorted((str(r.date_order), r.id, float(r.product_uom_qty)) for r in order_days.order_days(spark, root).collect())


def test_a_refresh_writes_only_days_that_differ(spark, scratch):
    orders = [(1, "2018-03-01"), (2, "2018-03-02"), (3, "2018-03-03")]
    lines = [(10, 1, 1), (11, 1, 2), (20, 2, 3), (30, 3, 4), (90, 99, 5)]
    steps = [
        (orders, lines, 4),
        (orders, lines, 0),
        (orders, [*lines[1:], (12, 1, 7)], 1),  # one line gone, one new, same day
        ([(1, "2018-03-02"), *orders[1:]], lines, 1),  # an order moves: its old day is empty, the new one is written
        (orders[:2], lines[:3], 2),  # the order moves back; a day and an unknown order vanish
        (orders, [], 0),
        (orders, lines[:1], 1),
    ]
    for n, (some_orders, some_lines, written) in enumerate(steps):
        t = _tables(spark, some_orders, some_lines)
        assert order_days.refresh_order_days(t, scratch) == written, n
        day_of = dict(some_orders)
        assert _held(spark, scratch) == sorted((str(day_of.get(o)), i, float(q)) for i, o, q in some_lines)


def test_a_stopped_refresh_leaves_the_copy_as_it_was(spark, scratch, monkeypatch):
    first = _tables(spark, [(1, "2018-03-01")], [(10, 1, 1)])
    order_days.refresh_order_days(first, scratch)
    held = _held(spark, scratch)
    later = _tables(spark, [(1, "2018-03-01")], [(10, 1, 2), (11, 1, 3)])
    with monkeypatch.context() as stopped:
        stopped.setattr(order_days, "max", lambda *_, **__: 1 / 0, raising=False)  # after the lines, before the note
        with pytest.raises(ZeroDivisionError):
            order_days.refresh_order_days(later, scratch)
    assert _held(spark, scratch) == held
    assert order_days.refresh_order_days(later, scratch) == 1
    assert [i for _, i, _ in _held(spark, scratch)] == [10, 11]


def test_one_day_reports_read_one_day(spark, sf001, scratch):
    t = Tables(spark, sf001)
    order_days.refresh_order_days(t, scratch)
    one_day = order_days.tables_of_days(t, scratch, "2018-03-15", "2018-03-16")
    files = one_day["sale_order_line"].inputFiles()
    assert files and all("date_order=2018-03-15" in f for f in files)
    assert one_day["sale_order_line"].count() < t["sale_order_line"].count() / 50
    for report in (sales.daily_orders, sales.category_orders, sales.high_value_orders):
        found, want = (sorted(map(str, report(spark, x, "2018-03-16").collect())) for x in (one_day, t))
        assert found == want
