"""Hand-computed cases: each status, boundary and rule worked out by hand.

They guard against a misreading shared by a Spark plan and its reference SQL.
All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dukaflow.functions import calendar, measures
from dukaflow.operators.latest import latest_per_key
from dukaflow.operators.skew import salted_join
from dukaflow.plans import inventory, pricing, purchasing, sales
from tests.builders import tables

D = dt.date(2018, 3, 16)  # a Friday


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_base_unit_quantity_and_price(spark):
    t = tables(spark, purchase_line=[{"id": 1, "product_qty": 3, "uom_factor": "0.125"},
                                      {"id": 2, "product_qty": 3, "uom_factor": 0}])
    rows = {r.line_id: r.base_qty for r in purchasing.base_unit_purchase_lines(spark, t).collect()}
    assert rows == {1: 24.0, 2: None}
    price = _one(spark, measures.base_price(F.lit(80).cast("decimal(18,4)"), F.lit(0.125).cast("decimal(18,6)")))
    assert float(price) == 10.0


def test_stock_on_hand_counts_border_crossings_once(spark):
    moves = [
        {"id": 1, "product_id": 7, "product_qty": 100, "uom_factor": 1, "location_id": 8, "location_dest_id": 12, "state": "done"},
        {"id": 2, "product_id": 7, "product_qty": 50, "uom_factor": 1, "location_id": 8, "location_dest_id": 61, "state": "done"},
        {"id": 3, "product_id": 7, "product_qty": 20, "uom_factor": 1, "location_id": 12, "location_dest_id": 61, "state": "done"},
        {"id": 4, "product_id": 7, "product_qty": 30, "uom_factor": 1, "location_id": 12, "location_dest_id": 9, "state": "done"},
        {"id": 4, "product_id": 7, "product_qty": 30, "uom_factor": 1, "location_id": 12, "location_dest_id": 9, "state": "done"},
        {"id": 5, "product_id": 7, "product_qty": 5, "uom_factor": 1, "location_id": 8, "location_dest_id": 12, "state": "assigned"},
        {"id": 6, "product_id": 7, "product_qty": 9, "uom_factor": 1, "location_id": None, "location_dest_id": 12, "state": "done"},
    ]
    t = tables(spark, stock_move=[dict(m, write_date="2018-03-01 10:00:00") for m in moves])
    assert [tuple(r) for r in inventory.stock_on_hand(spark, t).collect()] == [(7, 120.0)]


def test_trailing_outflow_window_includes_sundays_and_stops_at_d(spark):
    days = ["2018-02-13", "2018-02-14", "2018-03-11", "2018-03-17"]
    moves = [
        {"id": i, "product_id": 7, "product_qty": 26, "uom_factor": 1, "location_id": 12,
         "location_dest_id": 9, "state": "done", "write_date": f"{day} 12:00:00"}
        for i, day in enumerate(days)
    ]
    t = tables(spark, stock_move=moves)
    row = inventory.trailing_daily_outflow(spark, t, D).first()
    assert (row.product_id, row.outflow, row.rate) == (7, 52.0, 2.0)


@pytest.mark.parametrize(
    "bought, expected",
    [(10, "purchased"), (10.004, "purchased"), (9.995, "less purchased"), (12, "more purchased")],
)
def test_purchase_status_when_bought(spark, bought, expected):
    expr = measures.purchase_status(F.lit(bought).cast("decimal(18,4)"), F.lit(10), F.lit(0), F.lit(0))
    assert _one(spark, expr) == expected


def test_purchase_status_without_purchase(spark):
    nothing = F.lit(None).cast("decimal(18,4)")
    assert _one(spark, measures.purchase_status(nothing, F.lit(10), F.lit(5), F.lit(5))) == "purchase not required"
    assert _one(spark, measures.purchase_status(nothing, F.lit(10), F.lit(4), F.lit(5))) == "not purchased"


def test_purchase_status_without_an_amount_to_buy(spark):
    """Goods bought though nobody asked for any: the difference is above 0, so it isn't 'more purchased'."""
    unasked = F.lit(None).cast("decimal(18,4)")
    assert _one(spark, measures.purchase_status(F.lit(3), unasked, F.lit(9), F.lit(5))) == "not purchased"
    assert _one(spark, measures.purchase_status(F.lit(0), unasked, F.lit(9), F.lit(5))) == "purchase not required"


@pytest.mark.parametrize(
    "received, expected",
    [(10, "received"), (0, "less received"), (11, "more received"), (None, "not received")],
)
def test_receipt_status(spark, received, expected):
    expr = measures.receipt_status(F.lit(received).cast("decimal(18,4)"), F.lit(10))
    assert _one(spark, expr) == expected


@pytest.mark.parametrize("qoh, band", [(50, "Over Max"), (10, "Within Min/Max"), (9.9, "Under Min")])
def test_stock_band(spark, qoh, band):
    assert _one(spark, measures.stock_band(F.lit(qoh), F.lit(10), F.lit(50))) == band


def test_cover_days(spark):
    qoh = F.lit(120).cast("decimal(18,4)")
    assert float(_one(spark, measures.cover_days(qoh, F.lit(52).cast("decimal(18,4)")))) == 60.0
    assert _one(spark, measures.cover_days(qoh, F.lit(0).cast("decimal(18,4)"))) is None
    assert _one(spark, measures.cover_days(qoh, F.lit(None).cast("decimal(18,4)"))) is None


@pytest.mark.parametrize(
    "day, nxt, prev, confirm",
    [
        ("2018-03-16", "2018-03-17", "2018-03-15", "2018-03-16"),
        ("2018-03-17", "2018-03-19", "2018-03-16", None),
        ("2018-03-18", "2018-03-19", "2018-03-17", "2018-03-17"),
        ("2018-03-19", "2018-03-20", "2018-03-17", "2018-03-19"),
    ],
)
def test_working_day_helpers(spark, day, nxt, prev, confirm):
    d = dt.date.fromisoformat(day)

    def iso(x):
        return None if x is None else x.isoformat()

    assert iso(_one(spark, calendar.next_working_day(d))) == nxt
    assert iso(_one(spark, calendar.previous_working_day(d))) == prev
    assert iso(_one(spark, calendar.confirmation_day(d))) == confirm
    assert calendar.py_next_working_day(d).isoformat() == nxt
    assert calendar.py_previous_working_day(d).isoformat() == prev


def test_business_date_shifts_to_nairobi(spark):
    ts = F.lit("2018-03-18 22:00:00").cast("timestamp_ntz")
    assert _one(spark, calendar.business_date(ts)) == dt.date(2018, 3, 19)


@pytest.mark.parametrize(
    "ref, order_id",
    [("sale.order,12", 12), ("sale.order, 12 ", 12), ("sale.order", None), (None, None),
     ("sale.order,12x", None), ("stock.picking,5", 5), ("a,1,2", None)],
)
def test_reference_parsing(spark, ref, order_id):
    assert _one(spark, measures.ref_record_id(F.lit(ref).cast("string"))) == order_id


def test_latest_per_key_prefers_null_then_highest_id(spark):
    rows = [(1, 10, "2018-03-01 10:00:00"), (1, 11, "2018-03-01 11:00:00"), (1, 12, None),
            (2, 20, "2018-03-01 10:00:00"), (2, 21, "2018-03-01 10:00:00")]
    df = spark.createDataFrame(rows, "k bigint, id bigint, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {r.k: r.id for r in latest_per_key(df, ["k"], "ts", "id").collect()}
    assert got == {1: 12, 2: 21}


def test_purchase_vs_inbound_repeats_the_product_receipt(spark):
    day = "2018-03-16 09:00:00"
    t = tables(
        spark,
        product=[{"id": 7, "default_code": "P7", "name": "Seven", "list_price": 1, "uom_name": "Unit(s)", "create_date": day}],
        res_partner=[{"id": 3, "name": "Supplier", "create_date": day}],
        purchase_line=[
            {"id": 1, "order_id": 100, "order_name": "PO100", "state": "approved", "supplier_id": 3,
             "create_date": day, "date_order": day, "date_planned": day, "product_id": 7, "uom_factor": 1, "product_qty": 10},
            {"id": 2, "order_id": 101, "order_name": "PO101", "state": "approved", "supplier_id": 3,
             "create_date": day, "date_order": day, "date_planned": day, "product_id": 7, "uom_factor": 1, "product_qty": 10},
        ],
        stock_move=[{"id": 9, "product_id": 7, "product_qty": 20, "uom_factor": 1, "purchase_order_id": 100,
                     "location_id": 8, "location_dest_id": 12, "state": "done", "write_date": day, "scheduled_date": day}],
    )
    rows = purchasing.purchase_vs_inbound(spark, t, D).collect()
    assert sorted((r.po_name, r.qty_purchased, r.qty_received, r.state) for r in rows) == [
        ("PO100", 10.0, 20.0, "more received"), ("PO101", 10.0, 20.0, "more received")]


def _orders_world(spark, orders, lines, products=None, partners=None, **extra):
    products = products or [{"id": 7, "default_code": "P7", "name": "Seven", "list_price": 5,
                             "weight": 4, "uom_name": "Unit(s)", "create_date": "2018-01-01 00:00:00", "categ_id": 1}]
    partners = partners or [{"id": 3, "name": "Agent", "route_id": 1, "route_name": "R1", "create_date": "2018-01-01 00:00:00"},
                            {"id": 4, "name": "Customer", "create_date": "2018-01-01 00:00:00"}]
    base = {"create_date": "2018-03-01 00:00:00", "date_order": "2018-03-15", "partner_id": 3, "customer_id": 4}
    return tables(
        spark,
        sale_order=[dict(base, **o) for o in orders],
        sale_order_line=lines,
        product=products,
        product_category=[{"id": 1, "name": "Leaf", "parent_id": 2}, {"id": 2, "name": "Top"}],
        res_partner=partners,
        **extra,
    )


def test_layaway_prepayments_skip_nulls(spark):
    t = _orders_world(
        spark,
        [{"id": 1, "name": "SO1", "state": "sale", "islayaway": True, "confirmation_date": "2018-03-16 10:00:00",
          "payments": [100, 50, None]}],
        [{"id": i, "order_id": 1, "name": "l", "product_uom_qty": 1, "price_unit": 1} for i in (1, 2, 3)],
    )
    rows = sales.layaway_orders(spark, t, D).collect()
    assert [(r.order_id, r.prepayments) for r in rows] == [(1, 150.0)]


def test_loss_maker_threshold_uses_unrounded_cost(spark):
    products = [{"id": 7, "default_code": "A", "name": "A", "active": True, "sale_ok": True, "categ_id": 1,
                 "list_price": 10, "standard_price": 8, "uom_name": "u", "create_date": "2018-01-01 00:00:00"},
                {"id": 8, "default_code": "B", "name": None, "active": True, "sale_ok": True, "categ_id": 1,
                 "list_price": 10, "standard_price": 8, "uom_name": "u", "create_date": "2018-01-01 00:00:00"}]
    lines = [{"id": 1, "invoice_id": 1, "type": "in_invoice", "state": "paid", "product_id": 7, "uom_name": "u",
              "uom_factor": 1, "quantity": 1, "price_unit": 10, "create_date": "2018-03-01 00:00:00",
              "date_invoice": "2018-03-01", "sale_line_ids": []},
             {"id": 2, "invoice_id": 2, "type": "in_invoice", "state": "open", "product_id": 8, "uom_name": None,
              "uom_factor": 1, "quantity": 1, "price_unit": "10.004", "create_date": "2018-03-01 00:00:00",
              "date_invoice": "2018-03-01", "sale_line_ids": []}]
    t = tables(spark, product=products, invoice_line=lines,
               product_category=[{"id": 1, "name": "Leaf", "parent_id": None}])
    rows = pricing.loss_makers(spark, t).collect()
    assert [(r.product_id, r.product_name, r.last_price_unit, r.invoice_uom, r.cost_price) for r in rows] == [
        (8, "-", 10.0, "-", 8.0)]


def test_high_value_boundaries(spark):
    products = [{"id": 7, "default_code": "A", "name": "A", "list_price": 6000, "uom_name": "u", "create_date": "2018-01-01 00:00:00"},
                {"id": 8, "default_code": "B", "name": "B", "list_price": "6000.01", "uom_name": "u", "create_date": "2018-01-01 00:00:00"}]
    t = _orders_world(
        spark,
        [{"id": 1, "name": "SO1", "state": "draft", "amount_total": 10000},
         {"id": 2, "name": "SO2", "state": "draft", "amount_total": "10000.01"}],
        [{"id": 1, "order_id": 1, "product_id": 7, "name": "l", "product_uom_qty": 1, "price_unit": 1},
         {"id": 2, "order_id": 2, "product_id": 8, "name": "l", "product_uom_qty": 1, "price_unit": 1}],
        products=products,
    )
    assert [r.order_number for r in sales.high_value_orders(spark, t, D).collect()] == ["SO2"]
    assert [r.product_code for r in sales.high_value_products(spark, t, D).collect()] == ["B"]
    report = sales.high_value_report(spark, t, D).collect()
    assert [(r.section, r.line_id) for r in report] == [("High value orders", 2), ("High value products", 2)]


def test_repeat_customers_compare_calendar_days(spark):
    t = _orders_world(
        spark,
        [{"id": 1, "name": "SO1", "state": "sale", "confirmation_date": "2018-03-16 09:00:00"},
         {"id": 2, "name": "SO2", "state": "draft", "confirmation_date": "2018-03-16 14:00:00"},
         {"id": 3, "name": "SO3", "state": "sale", "confirmation_date": "2018-03-16 14:00:00", "customer_id": None}],
        [{"id": i, "order_id": i, "product_id": 7, "name": "l", "product_uom_qty": 1, "price_unit": 1} for i in (1, 2, 3)],
    )
    assert sorted(r.order_number for r in sales.repeat_customers(spark, t, D).collect()) == ["SO1", "SO2"]


def test_new_agents_have_few_orders_in_all(spark):
    partners = [{"id": 3, "name": "Three", "create_date": "2018-01-01 00:00:00"},
                {"id": 5, "name": "Four", "create_date": "2018-01-01 00:00:00"}]
    orders = [{"id": i, "name": f"SO{i}", "state": "cancel" if i in (1, 4) else "sale", "partner_id": 3 if i <= 3 else 5,
               "date_delivery": "2018-03-17"} for i in range(1, 8)]
    lines = [{"id": i, "order_id": i, "name": "l", "product_uom_qty": 1, "price_unit": 2} for i in range(1, 8)]
    t = _orders_world(spark, orders, lines, partners=partners)
    rows = sales.new_agent_deliveries(spark, t, D).collect()
    assert sorted(r.order_number for r in rows) == ["SO1", "SO2", "SO3"]
    assert {r.total for r in rows} == {2.0}


def _sync(processed):
    return {"qty": 1, "balance": 0, "receipt_ref": "R", "date_sync": "2018-03-16 10:00:00",
            "date_delivery": "2018-03-16", "processed": processed}


def test_high_value_workbooks_one_per_state(spark):
    t = _orders_world(
        spark,
        [{"id": 1, "name": "SO1", "state": "draft", "amount_total": 20000},
         {"id": 2, "name": "SO2", "state": "sale", "amount_total": 30000}],
        [{"id": 1, "order_id": 1, "product_id": 7, "name": "l", "product_uom_qty": 1, "price_unit": 1},
         {"id": 2, "order_id": 2, "product_id": 7, "name": "l", "product_uom_qty": 1, "price_unit": 1}],
    )
    books = sales.high_value_workbooks(spark, t, D)
    assert {state: [r.order_number for r in df.collect()] for state, df in books.items()} == {
        "draft": ["SO1"], "sale": ["SO2"]}


def test_received_moves_sent_twice_count_once(spark):
    day = "2018-03-16 09:00:00"
    move = {"id": 5, "product_id": 7, "product_qty": 4, "uom_factor": 1, "purchase_line_id": 1, "state": "done",
            "location_id": 8, "location_dest_id": 12, "write_date": day, "scheduled_date": day}
    t = tables(
        spark,
        purchase_line=[{"id": 1, "order_id": 100, "order_name": "PO100", "state": "approved", "supplier_id": 3,
                        "create_date": day, "date_order": day, "date_planned": day, "product_id": 7,
                        "uom_factor": 1, "product_qty": 4}],
        stock_move=[move, move, dict(move, id=6, state="cancel")],
    )
    rows = purchasing.received_purchase_orders(spark, t, D).collect()
    assert [(r.move_id, r.qty_received, r.supplier) for r in rows] == [(5, 4.0, None)]


def test_price_changes_once_each_with_editor(spark):
    audit = {"log_id": 1, "model": "Product Template", "res_id": 7, "record_name": "Seven", "field": "list_price",
             "old_value": "1250.0", "new_value": "1300.0"}
    rows = [dict(audit, id=1, user_id=50, write_date="2018-03-15 10:00:00"),
            dict(audit, id=1, user_id=50, write_date="2018-03-15 10:00:00"),
            dict(audit, id=2, user_id=99, write_date="2018-03-16 11:00:00"),
            dict(audit, id=3, user_id=50, write_date="2018-03-13 23:59:59"),
            dict(audit, id=4, user_id=50, field="name", write_date="2018-03-16 12:00:00")]
    t = tables(spark, audit_line=rows,
               res_partner=[{"id": 3, "name": "Editor", "user_id": 50, "create_date": "2018-01-01 00:00:00"}])
    got = [(r.change_id, r.changed_by, r.old_price) for r in pricing.price_changes(spark, t, D).collect()]
    assert got == [(2, None, "1250.0"), (1, "Editor", "1250.0")]


def test_requisition_rows_per_unit_and_nulls_as_zero(spark):
    day = "2018-03-16 08:00:00"
    base = {"requisition_id": 1, "requisition_date": day, "create_date": day, "product_id": 7, "uom_factor": 1}
    t = tables(
        spark,
        product=[{"id": 7, "default_code": "P7", "name": "Seven", "list_price": 1, "uom_name": "Unit(s)",
                  "create_date": day, "categ_id": 1, "can_stock": True}],
        product_category=[{"id": 1, "name": "Leaf"}],
        requisition_line=[dict(base, id=1, uom_name="Unit(s)", product_qty=5, qty_to_purchase=None, qty_available=None),
                          dict(base, id=2, uom_name="Box", product_qty=1, qty_to_purchase=2, qty_available=3)],
    )
    rows = {r.uom_name: r for r in purchasing.requisition_vs_purchase(spark, t, D).collect()}
    assert (rows["Unit(s)"].qoh, rows["Unit(s)"].qty_2_purchase, rows["Unit(s)"].state) == (0.0, 0.0, "not purchased")
    assert (rows["Box"].qoh, rows["Box"].qty_ordered, rows["Box"].state) == (3.0, 1.0, "purchase not required")
    assert rows["Box"].product_categ_name == "Leaf"


def test_salted_join_equals_the_plain_join(spark):
    # made-up rows: key 1 is hot, key 3 has no match, key None never matches
    left = spark.createDataFrame([(i, 1) for i in range(50)] + [(100, 2), (101, 3), (102, None)], "lid bigint, k bigint")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "k bigint, name string")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, left.join(right, "k", how).select("lid", "k", "name").collect()), key=str)
        salted = sorted(map(tuple, salted_join(left, right, "k", how, 4).select("lid", "k", "name").collect()), key=str)
        assert salted == plain
    with pytest.raises(ValueError):
        salted_join(left, right, "k", "right")
