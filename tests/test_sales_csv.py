"""Product totals survive the CSV round trip, blanks and case included."""

from __future__ import annotations

from mixline.operators import sales
from mixline.workspace import new_location


def test_csv_round_trip(spark):
    lines = spark.createDataFrame(
        [(" cemento", 2, 1.5), ("cemento", 1, None), ("CEMENTO", None, 3.0), (None, 4, 1.0), ("arena ", -1, 2.0)],
        "producto string, cantidad int, precio double",
    )
    totals = sales.product_totals(lines)
    path = new_location(spark, "totals_csv")
    sales.write_csv(totals, path)
    back = {r.producto: r.total for r in sales.read_totals_csv(spark, path).collect()}
    assert back == {" cemento": 3.0, "cemento": 0.0, "CEMENTO": 0.0, "arena ": -2.0}
