"""Hand-computed cases for margins, stock planning, fulfilment and the reference audit. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from dukaflow.plans import planning, pricing, references
from tests.builders import tables

DAY = "2018-01-01 00:00:00"


def _invoice(n, kind, day, qty, price, factor=1, product=7, state="paid", number=None, bills=()):
    return {"id": n, "type": kind, "date_invoice": day, "quantity": qty, "price_unit": price, "uom_factor": factor,
            "product_id": product, "state": state, "number": number, "sale_line_ids": list(bills)}


def _move(n, qty, source, dest, state="done", day="2018-03-01 10:00:00", product=7, factor=1, sale=None):
    return {"id": n, "product_id": product, "product_qty": qty, "uom_factor": factor, "location_id": source,
            "location_dest_id": dest, "state": state, "write_date": day, "sale_id": sale}


def test_sales_cost_the_supplier_price_in_force(spark):
    lines = [
        _invoice(1, "out_invoice", "2018-01-05", 2, 10),  # before any supplier price: standard price 3
        _invoice(2, "in_invoice", "2018-01-10", 1, 4),
        _invoice(3, "in_invoice", "2018-01-10", 1, 40, factor="0.125"),  # a box of eight, later line of the day: 5 each
        _invoice(4, "out_invoice", "2018-01-10", 1, 10),  # same day: 5
        _invoice(5, "out_refund", "2018-01-20", 1, 10),  # taken back at 5
        _invoice(6, "in_invoice", "2018-02-01", 1, 9),
        _invoice(7, "out_invoice", "2018-02-01", 1, 80, factor="0.125"),  # eight pieces at 9
        _invoice(8, "out_invoice", "2018-02-03", 1, 7, factor=0),  # no unit: revenue without cost
        _invoice(9, "out_invoice", "2018-02-03", 1, 6, product=8),  # neither supplier nor standard price
        _invoice(10, "in_invoice", "2018-02-02", 1, 99, state="draft"),
    ]
    t = tables(spark, invoice_line=lines, product=[{"id": 7, "standard_price": 3, "create_date": DAY}])
    rows = {(r.month.month, r.product_id): tuple(r)[2:] for r in pricing.realised_margins(spark, t).collect()}
    assert rows == {
        (1, 7): (2.0, 20.0, 6.0, 0.0, 14.0),
        (2, 7): (8.0, 87.0, 72.0, 7.0, 8.0),
        (2, 8): (1.0, 6.0, 0.0, 6.0, 0.0),
    }


def test_a_later_supplier_invoice_leaves_earlier_months_alone(spark):
    lines = [_invoice(1, "in_invoice", "2018-01-02", 1, 4), _invoice(2, "out_invoice", "2018-01-05", 1, 10)]
    later = [_invoice(3, "in_invoice", "2018-01-06", 1, 8), _invoice(4, "out_invoice", "2018-02-05", 1, 10)]
    before = pricing.realised_margins(spark, tables(spark, invoice_line=lines)).collect()
    after = pricing.realised_margins(spark, tables(spark, invoice_line=lines + later)).collect()
    assert before[0] in after and {r.margin for r in after} == {6.0, 2.0}


def test_month_end_stock_has_no_gaps(spark):
    moves = [
        _move(1, 10, 8, 12, day="2018-01-31 23:00:00"),
        _move(1, 10, 8, 12, day="2018-01-31 23:00:00"),  # sent twice
        _move(2, 4, 12, 13, day="2018-03-02 09:00:00"),  # a transfer leaves 12 and enters 13
        _move(3, 5, 12, 12, day="2018-03-02 09:00:00"),
        _move(4, 5, None, 12, day="2018-03-02 09:00:00"),
        _move(5, 9, 13, 9, day="2018-04-05 09:00:00", product=8),
    ]
    t = tables(spark, stock_move=moves, product=[{"id": 7, "standard_price": "2.5", "create_date": DAY}])
    rows = {(r.location_id, r.product_id, r.month_end.month): tuple(r)[3:] for r in planning.month_end_stock(spark, t).collect()}
    assert rows == {
        (12, 7, 1): (10.0, 0.0, 10.0, 25.0),
        (12, 7, 2): (0.0, 0.0, 10.0, 25.0),
        (12, 7, 3): (0.0, 4.0, 6.0, 15.0),
        (12, 7, 4): (0.0, 0.0, 6.0, 15.0),
        (13, 7, 3): (4.0, 0.0, 4.0, 10.0),
        (13, 7, 4): (0.0, 0.0, 4.0, 10.0),
        (13, 8, 4): (0.0, 9.0, -9.0, None),
    }
    assert planning.month_end_stock(spark, tables(spark)).count() == 0


def _reorder_world(spark):
    rule = {"reorder_active": True, "can_stock": True, "create_date": DAY}
    products = [dict(rule, id=7, default_code="A", reorder_min=20, reorder_max=50),
                dict(rule, id=8, default_code="B", reorder_min=20, reorder_max=10),
                dict(rule, id=9, default_code="C", reorder_min=20),
                dict(rule, id=10, default_code="D", reorder_min=0, reorder_max=5),
                dict(rule, id=11, reorder_active=False, reorder_min=9, reorder_max=9)]
    moves = [_move(1, 30, 8, 12), _move(2, 5, 8, 61, "assigned"), _move(3, 2, 8, 12, "waiting"), _move(4, 9, 12, 9, "assigned"),
             _move(5, 3, 12, 61), _move(6, 4, 12, 9), _move(7, 99, 8, 12, "draft")]
    order = {"state": "progress", "create_date": DAY, "date_order": "2018-03-15", "date_delivery": "2018-03-17"}
    orders = [dict(order, id=1), dict(order, id=2, date_order="2018-03-16"), dict(order, id=3, date_delivery="2018-03-16"),
              dict(order, id=4, state="sale")]
    lines = [{"id": n, "order_id": n, "product_id": 7, "product_uom_qty": 15, "price_unit": 1} for n in (1, 2, 3, 4)]
    days = {"2018-02-13": 1, "2018-02-14": 26, "2018-03-11": 260, "2018-03-16": 26, "2018-03-17": 52}  # 03-11 is a Sunday
    invoices = [_invoice(n, "out_invoice", d, q, 1, number="SAJ/1") for n, (d, q) in enumerate(days.items())]
    invoices += [_invoice(8, "out_invoice", "2018-03-16", 26, 1, number="EXJ/1"),
                 _invoice(9, "out_invoice", "2018-03-16", 26, 1, number="SAJ/2", state="cancel")]
    return tables(spark, product=products, stock_move=moves, sale_order=orders, sale_order_line=lines, invoice_line=invoices)


def test_reorder_proposal_fills_up_to_the_rule(spark):
    t = _reorder_world(spark)
    rows = {r.code: tuple(r)[2:] for r in planning.reorder_proposal(spark, t).collect()}
    assert rows == {
        "A": (26.0, 7.0, 15.0, 18.0, 32.0, 2.0),
        "B": (0.0, 0.0, 0.0, 0.0, 20.0, 0.0),  # a minimum above the maximum wins
        "C": (0.0, 0.0, 0.0, 0.0, None, 0.0),
        "D": (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }
    for options, rate in (({"exclude_sundays": False}, 12.0), ({"open_ended": True}, 4.0)):
        found = {r.code: r.daily_sales for r in planning.reorder_proposal(spark, t, **options).collect()}
        assert found["A"] == rate


def _forecast_error(spark, t, day, history):
    """Summed absolute errors of the forecast and of 1/26 of the last 30 days, per product over four weeks."""
    ahead = [day + dt.timedelta(days=n) for n in range(1, 29)]
    ahead = [d for d in ahead if d.weekday() != 6]
    got: dict = {}
    for r in planning.demand_forecast(spark, t, day).collect():
        assert r.day in ahead and r.forecast is not None and r.forecast >= 0
        got.setdefault(r.product_id, []).append(r.forecast)
    known = {p for p, d, _ in history if d <= day}
    assert set(got) == known and all(len(f) == len(ahead) for f in got.values())
    ours = plain = 0.0
    for p in known:
        true = sum(q for x, d, q in history if x == p and d in ahead)
        recent = sum(q for x, d, q in history if x == p and day - dt.timedelta(days=30) <= d <= day)
        ours += abs(sum(got[p]) - true)
        plain += abs(recent / 26 * len(ahead) - true)
    return ours, plain


def _orders(spark, history):
    orders = [{"id": n, "state": "sale", "date_order": d, "create_date": DAY} for n, (_, d, _) in enumerate(history)]
    lines = [{"id": n, "order_id": n, "product_id": p, "product_uom_qty": q, "price_unit": 1} for n, (p, _, q) in enumerate(history)]
    return tables(spark, sale_order=orders, sale_order_line=lines)


def test_forecast_beats_the_plain_average_on_rare_sellers(spark):
    """Each of 60 products sells in every seventh week, so the last month says little about the next."""
    first = dt.date(2018, 1, 1)
    history = [(p, first + dt.timedelta(days=7 * w + p % 6), 10) for p in range(60) for w in range(p % 7, 26, 7)]
    ours, plain = _forecast_error(spark, _orders(spark, history), dt.date(2018, 5, 1), history)
    assert ours < 0.9 * plain


def test_forecast_without_history_is_the_plain_average_and_never_looks_ahead(spark):
    day = dt.date(2018, 3, 16)
    past = [(7, day, 26), (7, day - dt.timedelta(days=3), 26), (8, day - dt.timedelta(days=5), 13)]
    later = [(7, day + dt.timedelta(days=1), 900), (9, day + dt.timedelta(days=2), 5)]
    ours, plain = _forecast_error(spark, _orders(spark, past + later), day, past + later)
    assert ours == pytest.approx(plain)
    rows = [sorted(map(tuple, planning.demand_forecast(spark, _orders(spark, h), day).collect())) for h in (past, past + later)]
    assert rows[0] == rows[1]
    assert planning.demand_forecast(spark, tables(spark), day).count() == 0


def test_reference_audit(spark):
    t = tables(spark, product_category=[{"id": 1, "name": "All"}, {"id": 2, "name": "Leaf", "parent_id": 1}],
               product=[{"id": 7, "categ_id": 2}, {"id": 8, "categ_id": 5}, {"id": 9, "categ_id": 5}, {"id": 10}],
               stock_move=[_move(1, 1, 1, 2, sale=4), _move(1, 1, 1, 2, sale=4), _move(2, 1, 1, 2, product=6)])
    rows = {r.source: tuple(r)[1:] for r in references.dangling_references(spark, t).collect()}
    assert len(rows) == 19
    assert rows["product.categ_id"] == ("product_category", 4, 1, 2, 1)
    assert rows["product_category.parent_id"] == ("product_category", 2, 1, 0, 0)
    assert rows["stock_move.sale_id"] == ("sale_order", 2, 1, 1, 1)
    assert rows["stock_move.product_id"] == ("product", 2, 0, 1, 1)
    assert rows["return_line.partner_id"] == ("res_partner", 0, 0, 0, 0)
