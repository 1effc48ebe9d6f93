import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.sources.tables import SOURCE_SPECS
from tests.helpers import LINES, ORDERS, order, ordered


def test_text_numbers_and_dates_parse_strictly(spark):
    spec = cleaning.TableSpec("t", (("n", "double"), ("i", "bigint"), ("d", "date")), ("n",), ("d",))
    rows = [("1.5", "3.0", "2024-01-05"), ("NaN", "3.7", "2024-01-05T10:00:00"), ("N/A", "1e3", "2024-02-30"),
            ("1d", "", "2024"), ("1,000", None, "")]
    df = spark.createDataFrame(rows, "n string, i string, d string")
    got = [tuple(r) for r in cleaning.conform(df, spec).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [(1.5, 3, d), (None, 4, d), (None, 1000, None), (None, None, None), (None, None, None)]


def test_first_row_in_input_order_wins(spark):
    newer = dt.datetime(2025, 1, 1)
    rows = [order("A", status="Placed"), order("B"), order("A", status="Cancelled", updated=newer),
            order(None, status="first-null"), order(None, status="second-null")]
    silver = cleaning.silver_table(ordered(spark, ORDERS, rows), "shop_orders")
    got = {r["order_id"]: r["status"] for r in silver.collect()}
    assert got == {"A": "Placed", "B": "Placed", None: "first-null"}
    assert silver.columns == SOURCE_SPECS["shop_orders"].column_names


def test_silver_is_idempotent_and_partition_independent(spark, sf001):
    from ledgerline.sources.tables import read_source

    raw = read_source(spark, sf001, "shop_orders")
    once = cleaning.silver_table(raw, "shop_orders", keep_order=True)
    twice = cleaning.silver_table(once, "shop_orders", keep_order=True)
    shuffled = cleaning.silver_table(raw.repartition(7, "status"), "shop_orders", keep_order=True)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.count() == once.count()


def test_lines_differing_only_in_price_text(spark):
    rows = [("O1", "P1", "1", "10.0", "10.0"), ("O1", "P1", "1", "10.00", "10.0"), ("O1", "P1", "2", "10.0", "20.0")]
    df = ordered(spark, "order_id string, product_id string, quantity string, unit_price string, line_total string",
                 rows)
    assert cleaning.silver_table(df, "order_lines").count() == 2
    assert cleaning.light_clean(df, "order_lines").count() == 3


def test_staging_keeps_every_row_and_nulls_empty_text(spark):
    rows = [order("A"), order("A"), ("", None, "2024-13-01", "", "", "", 1.0, 0.0, 0.0, 0.0, 1.0, None, None)]
    staged = cleaning.stage_table(ordered(spark, ORDERS, rows), "shop_orders")
    assert staged.count() == 3
    last = staged.filter(F.col("order_id").isNull()).first()
    assert last["channel"] is None and last["order_date"] is None


def test_empty_input_keeps_schema(spark):
    empty = ordered(spark, LINES, [])
    out = cleaning.silver_table(empty, "order_lines")
    assert out.count() == 0 and out.columns == SOURCE_SPECS["order_lines"].column_names


def test_first_row_across_files_follows_path_then_position(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from ledgerline.sources.tables import read_source

    folder = tmp_path / "customers"
    os.makedirs(folder)
    cols = ["customer_id", "email", "first_name", "last_name", "geo_id", "segment", "created_at", "updated_at",
            "is_deleted"]

    def rows(pairs):
        ts = dt.datetime(2024, 1, 1)
        data = [(c, e, "F", "L", "G", "S", ts, ts, 0) for c, e in pairs]
        return pa.table({name: [r[i] for r in data] for i, name in enumerate(cols)})

    # part-b holds "x" at row 0; part-a holds it at row 2 and is first by path.
    pq.write_table(rows([("y", "b0"), ("x", "b1")]), folder / "part-b.parquet")
    pq.write_table(rows([("z", "a0"), ("w", "a1"), ("x", "a2")]), folder / "part-a.parquet")
    silver = cleaning.silver_table(read_source(spark, str(tmp_path), "customers"), "customers")
    assert {r.customer_id: r.email for r in silver.collect()}["x"] == "a2"


def test_named_coercions_ignore_absent_columns(spark):
    df = spark.createDataFrame([("2024-01-05T10:00:00", "2024-01-05", "1.5"), ("junk", "2024-02-30", "NaN")],
                               "ts string, d string, n string")
    out = cleaning.coerce_numerics(cleaning.coerce_dates(cleaning.coerce_timestamps(df, ["ts", "absent"]),
                                                         ["d"]), ["n", "gone"])
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(dt.datetime(2024, 1, 5, 10), dt.date(2024, 1, 5), 1.5), (None, None, None)]
    typed = spark.createDataFrame([(3,)], "x long")
    assert typed.select(cleaning.safe_cast("x", typed.schema["x"].dataType, "double")).first()[0] == 3.0
