"""Column functions on values at their limits."""

from dukaflow.functions.measures import ref_record_id


def test_reference_ids_of_any_length(spark):
    refs = {
        "sale.order,1000000000000000001": 1000000000000000001,
        "sale.order,00000000000000000000012": 12,
        "sale.order,99999999999999999999": None,
        "sale.order,12x": None,
        None: None,
    }
    df = spark.createDataFrame([(r,) for r in refs], "ref string")
    assert {r.ref: r.id for r in df.select("ref", ref_record_id("ref").alias("id")).collect()} == refs
