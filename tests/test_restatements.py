"""Restated revenue: what was reported once stays stored."""

import datetime as dt

from ledgerline.operators.restatements import revenue_by_delivery, store_new_deliveries


def test_stored_figures_stay(spark, tmp_path):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [("O1", "Placed", jan, 10.0, at(1, 5)), ("O2", "Placed", jan, 5.0, at(1, 5)), ("O1", "Placed", jan, 11.0, at(1, 9)),
            ("O2", "Cancelled", jan, 5.0, at(2, 1)), ("O1", "Placed", feb, 11.0, at(3, 1)), ("O3", "Placed", feb, None, at(3, 2)), ("O3", "Placed", feb, None, at(4, 2))]
    sent = [(*r, "file", i) for i, r in enumerate(rows)]
    schema = "order_id string, status string, order_date date, order_total double, updated_at timestamp_ntz, _src_file string, _src_pos long"
    table, target = spark.createDataFrame(sent, schema), str(tmp_path / "figures")
    first = {(jan, jan, 16.0, 2, 16.0), (jan, feb, 11.0, 1, -5.0)}
    later = {(jan, mar, 0.0, 0, -11.0), (feb, mar, 11.0, 2, 11.0)}
    assert {tuple(r) for r in store_new_deliveries(revenue_by_delivery(table.where("updated_at < '2024-03-01'")), target).collect()} == first
    for _ in range(2):
        found = store_new_deliveries(revenue_by_delivery(table), target).collect()
        assert len(found) == 4 and {tuple(r) for r in found} == first | later
