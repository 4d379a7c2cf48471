"""The command line writes a report as CSV with display labels."""

from __future__ import annotations

import os

from dukaflow.__main__ import _parameters, _value, main


def test_parameter_values():
    assert _value("12,61") == (12, 61)
    assert _value("400") == 400
    assert _value("2018-03-16") == "2018-03-16"


def test_one_value_does_for_a_parameter_that_takes_several():
    def report(spark, source, d="2018-03-16", codes=("KX001", "KX002"), locations=(12, 13)):
        """Takes what reports take."""

    given = ["codes=KX001", "locations=12", "d=2018-03-17"]
    assert _parameters(report, given) == {"codes": ("KX001",), "locations": (12,), "d": "2018-03-17"}


def test_report_to_csv(spark, data_dir, scratch):
    out = os.path.join(scratch, "sheet")
    assert main(["report", "stock_on_hand", "--source", os.path.join(data_dir, "sf0.01"), "--out", out,
                 "--param", "locations=12,61"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["Product ID", "Qty On Hand"]
    assert back.count() > 0
