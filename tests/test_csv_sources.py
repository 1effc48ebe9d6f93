"""Raw CSV extracts: read as text with input order, then typed and deduplicated."""

import csv
import datetime as dt
import decimal

import pytest

from ledgerline.operators import cleaning, marts
from ledgerline.plans.csv_silver import build_silver_from_csv
from ledgerline.sources.files import MISSING_MARKS, read_csv_inferred, read_csv_sources, read_csv_text
from ledgerline.sources.tables import SOURCE_SPECS


def test_csv_extract_to_silver(spark, tmp_path):
    # Made-up order rows: a re-sent order, a bad date, a padded status and an N/A amount.
    (tmp_path / "shop_orders.csv").write_text(
        "order_id,customer_id,order_date,channel,status,warehouse_id,subtotal,discount,tax,shipping_fee,"
        "order_total,created_at,updated_at\n"
        "ORD1,C1,2024-01-05,Web,Placed,W001,10.0,0,0,0,10.0,2024-01-05T10:00:00,2024-01-05T10:00:00\n"
        "ORD2,C2,2025-02-30,Web, Cancelled,W001,5,0,0,0,N/A,2024-01-05T10:00:00,2024-01-05T10:00:00\n"
        "ORD1,C1,2024-01-05,Web,Cancelled,W001,10.0,0,0,0,10.0,2024-01-05T10:00:00,2024-02-05T10:00:00\n"
    )
    raw = read_csv_sources(spark, str(tmp_path), ["shop_orders"])["shop_orders"]
    silver = {r.order_id: r for r in cleaning.silver_table(raw, "shop_orders").collect()}
    assert silver["ORD1"].status == "Placed" and silver["ORD1"].order_date == dt.date(2024, 1, 5)
    assert silver["ORD2"].order_date is None and silver["ORD2"].order_total is None
    assert silver["ORD2"].status == " Cancelled"
    assert silver["ORD1"].updated_at == dt.datetime(2024, 1, 5, 10, 0)
    with pytest.raises(FileNotFoundError, match="payments"):
        read_csv_sources(spark, str(tmp_path), ["shop_orders", "payments"])


def test_inferred_csv_with_dates(spark, tmp_path):
    (tmp_path / "m.csv").write_text("month,total\n2024-01-01,1.5\nbad,2\n")
    rows = read_csv_inferred(spark, str(tmp_path / "m.csv"), ("month",)).collect()
    assert [(r.month, r.total) for r in rows] == [(dt.date(2024, 1, 1), 1.5), (None, 2.0)]


def test_inferred_dates_with_a_time_of_day(spark, tmp_path):
    (tmp_path / "t.csv").write_text("day,total\n2024-01-01T10:00:00,1\n2024-01-02T23:59:59,2\n")
    rows = read_csv_inferred(spark, str(tmp_path / "t.csv"), ("day",)).collect()
    assert [r.day for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_missing_marks_and_line_breaks(spark, tmp_path):
    # Made-up names: one with a line break, quotes, a comma and blanks, then one for each missing-value mark.
    name = ' Ann "A"\r\nLee,\nJr. '
    marks = ["", *MISSING_MARKS]
    with open(tmp_path / "t.csv", "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerows([["id", "name"], ["007", name], *[[f"{i:03}", m] for i, m in enumerate(marks, 100)], ["200", "none"], ["201", " NA"]])
    rows = read_csv_text(spark, str(tmp_path / "t.csv")).orderBy("_src_file", "_src_pos").collect()
    assert [r.id for r in rows] == ["007", *[f"{i:03}" for i in range(100, 100 + len(marks))], "200", "201"]
    assert [r.name for r in rows] == [name, *[None] * len(marks), "none", " NA"]


def test_csv_folder_becomes_silver(spark, tmp_path):
    for spec in SOURCE_SPECS.values():
        (tmp_path / f"{spec.name}.csv").write_text(",".join(spec.column_names) + "\n")
    # Made-up stock movements: one sent twice, one without a quantity.
    with open(tmp_path / "inventory_movements.csv", "a") as f:
        f.write("IM1,2024-01-05T10:00:00,W001,P1,RECEIPT,5\nIM2,2024-01-05T10:00:00,W001,P1,SHIP,N/A\nIM1,2024-01-05T10:00:00,W001,P1,RECEIPT,6\n")
    silver = tmp_path / "silver"
    for _ in range(2):  # the second run replaces the first one's tables
        report = {r.table_name: tuple(r)[1:] for r in build_silver_from_csv(spark, str(tmp_path), str(silver)).collect()}
    assert report.pop("inventory_movements") == (3, 2, 1) and set(report.values()) == {(0, 0, 0)} and len(report) == 14
    rows = spark.read.parquet(str(silver / "inventory_movements")).orderBy("movement_id").collect()
    assert [(r.movement_ts, r.quantity) for r in rows] == [(dt.datetime(2024, 1, 5, 10), 5), (dt.datetime(2024, 1, 5, 10), None)]
    (tmp_path / "payments.csv").rename(tmp_path / "other.csv")
    with pytest.raises(FileNotFoundError, match="payments"):
        build_silver_from_csv(spark, str(tmp_path), str(silver))


def test_order_totals_round_each_step(spark):
    lines = spark.createDataFrame([("O1", 3, 19.99), ("O1", 1, 5.005), ("O2", 2, 1.0)],
                                  "order_id string, quantity long, unit_price double")
    rates = spark.createDataFrame([("O1", 0.1, 0.0825, 7.5), ("O2", 0.0, 0.0, 0.0)],
                                  "order_id string, discount_rate double, tax_rate double, shipping_fee double")
    got = {r.order_id: r for r in marts.order_totals(lines, rates).collect()}
    d = decimal.Decimal
    sub = d("59.97") + d("5.01")
    disc = (sub * d("0.1")).quantize(d("0.01"), decimal.ROUND_HALF_UP)
    tax = ((sub - disc) * d("0.0825")).quantize(d("0.01"), decimal.ROUND_HALF_UP)
    assert (got["O1"].subtotal, got["O1"].discount, got["O1"].tax) == (float(sub), float(disc), float(tax))
    assert got["O1"].order_total == float(sub - disc + tax + d("7.5"))
    assert got["O2"].order_total == 2.0
