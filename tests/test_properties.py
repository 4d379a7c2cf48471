"""Properties checked on generated input (the rows are made up by the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dukaflow.plans import inventory
from dukaflow.sources.snapshots import SnapshotSpec, insert_if_absent, read_table
from dukaflow.sources.tables import Tables
from tests.builders import tables

SPEC = SnapshotSpec("keys", ("k", "date_report"), "k string, v bigint, date_report date")
DAYS = [dt.date(2018, 3, 16), dt.date(2018, 3, 17)]
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))
batches = st.lists(st.tuples(keys, st.integers(0, 9), st.sampled_from(DAYS)), min_size=0, max_size=12)


@SLOW
@given(first=batches, second=batches)
def test_loads_count_every_row_and_never_store_a_key_twice(spark, first, second):
    path = os.path.join(tempfile.mkdtemp(prefix="dukaflow-prop-"), "keys")
    total_inserted = 0
    for batch in (first, second):
        result = insert_if_absent(spark, spark.createDataFrame(batch, SPEC.schema), path, SPEC).totals().first()
        assert result.inserted + result.duplicates == len(batch)
        total_inserted += result.inserted
    stored = [(r.k, r.date_report) for r in read_table(spark, path, SPEC).collect()]
    assert len(stored) == len(set(stored)) == total_inserted
    assert set(stored) == {(k, d) for k, _, d in first + second}
    again = insert_if_absent(spark, spark.createDataFrame(second, SPEC.schema), path, SPEC).totals().first()
    assert (again.inserted, again.duplicates) == (0, len(second))


moves = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 50),
        st.sampled_from([8, 12, 61, 9, None]),
        st.sampled_from([8, 12, 61, 9, None]),
        st.sampled_from(["done", "assigned"]),
    ),
    min_size=1,
    max_size=15,
)


def _ledger(spark, rows, extra=()):
    all_rows = list(rows) + list(extra)
    return tables(
        spark,
        stock_move=[
            {"id": i, "product_id": p, "product_qty": q, "uom_factor": 1, "location_id": src,
             "location_dest_id": dst, "state": state, "write_date": "2018-03-01 10:00:00"}
            for i, (p, q, src, dst, state) in enumerate(all_rows)
        ],
    )


@SLOW
@given(rows=moves, internal=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 50)), max_size=5))
def test_internal_moves_and_repartitioning_leave_stock_unchanged(spark, rows, internal):
    base = sorted(map(tuple, inventory.stock_on_hand(spark, _ledger(spark, rows)).collect()))
    shuffled = Tables(spark, frames={"stock_move": _ledger(spark, rows)["stock_move"].repartition(3)})
    assert sorted(map(tuple, inventory.stock_on_hand(spark, shuffled).collect())) == base
    inside = [(p, q, 12, 61, "done") for p, q in internal]
    with_internal = sorted(map(tuple, inventory.stock_on_hand(spark, _ledger(spark, rows, inside)).collect()))
    assert with_internal == base
