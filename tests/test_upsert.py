"""Current-state merge: order-independent, idempotent, equal to a brute force."""

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.operators.upsert import compact, merge_latest, merge_new_files, read_current
from ledgerline.sources.tables import SOURCE_SPECS, read_source


def brute_force_latest(path, key):
    df = pq.read_table(path).to_pandas()
    df["_pos"] = range(len(df))
    df = df[df[key].notna()]
    df["_has_ts"] = df["updated_at"].notna()
    df = df.sort_values(["_has_ts", "updated_at", "_pos"], na_position="first")
    return df.groupby(key, dropna=False).tail(1).drop(columns=["_pos", "_has_ts"])


def test_batches_replay_and_brute_force(spark, tmp_path, data_root):
    src = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(src, "shop_orders.parquet"))
    batches = tmp_path / "batches"
    os.makedirs(batches / "shop_orders")
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), batches / "shop_orders" / f"part-{i}.parquet")
    key = SOURCE_SPECS["shop_orders"].key
    cols = SOURCE_SPECS["shop_orders"].column_names

    one = str(tmp_path / "one")
    merge_latest(spark, one, read_source(spark, src, "shop_orders"), key)

    split = str(tmp_path / "split")
    for i in (2, 0, 1, 1):  # out of order, with one batch replayed
        batch = read_source(spark, str(batches), "shop_orders").filter(f"_src_file like '%part-{i}.parquet'")
        merge_latest(spark, split, batch, key)

    a = read_current(spark, one, key, cols)
    b = read_current(spark, split, key, cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0

    expected = brute_force_latest(os.path.join(src, "shop_orders.parquet"), "order_id")
    got = a.toPandas().sort_values("order_id").reset_index(drop=True)
    expected = expected[cols].sort_values("order_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)


def test_empty_first_batch_then_rows(spark, tmp_path, data_root):
    src = os.path.join(data_root, "sf0.001")
    key = SOURCE_SPECS["customers"].key
    target = str(tmp_path / "customers_current")
    rows = read_source(spark, src, "customers")
    merge_latest(spark, target, rows.limit(0), key)
    merge_latest(spark, target, rows, key)
    current = read_current(spark, target, key, SOURCE_SPECS["customers"].column_names)
    assert current.count() == rows.select("customer_id").distinct().count()


def test_small_batch_adds_only_its_rows_and_compaction_keeps_the_table(spark, tmp_path, data_root):
    key, cols = SOURCE_SPECS["customers"].key, SOURCE_SPECS["customers"].column_names
    rows = read_source(spark, os.path.join(data_root, "sf0.001"), "customers")
    target = str(tmp_path / "customers_current")
    merge_latest(spark, target, rows, key)
    before = spark.read.parquet(f"{target}/generation-0").count()

    changed = rows.filter("customer_id = 'C000000000001'").withColumn(
        "updated_at", F.lit("2030-01-01").cast("timestamp_ntz")).withColumn("segment", F.lit("Changed"))
    merge_latest(spark, target, changed, key)
    assert spark.read.parquet(f"{target}/generation-0").count() == before + 1
    current = read_current(spark, target, key, cols)
    assert [r.customer_id for r in current.filter("segment = 'Changed'").collect()] == ["C000000000001"]

    os.makedirs(f"{target}/generation-1/_temporary")  # a compaction that was cut off
    expected = set(current.collect())
    assert compact(spark, target, key).endswith("generation-2")
    assert set(read_current(spark, target, key, cols).collect()) == expected
    assert spark.read.parquet(f"{target}/generation-2").count() == before
    merge_latest(spark, target, rows, key)  # older rows sent again change nothing
    assert set(read_current(spark, target, key, cols).collect()) == expected


def test_only_new_and_rewritten_files_are_merged(spark, tmp_path):
    source, target = str(tmp_path / "orders"), str(tmp_path / "current")

    def send(name, *rows):
        spark.createDataFrame(rows, "id string, status string, updated_at long").coalesce(1).write.mode("overwrite").parquet(f"{source}/{name}")

    def current():
        return {tuple(r) for r in read_current(spark, target, ["id"], ["id", "status"]).collect()}

    send("day=1", ("a", "new", 1), ("b", "new", 1))
    assert merge_new_files(spark, target, source, ["id"]) == 1
    assert merge_new_files(spark, target, source, ["id"]) == 0
    send("day=2", ("a", "sent", 2))
    assert merge_new_files(spark, target, source, ["id"]) == 1
    assert current() == {("a", "sent"), ("b", "new")}
    send("day=1", ("a", "new", 1), ("b", "paid", 3), ("c", "new", 3))
    assert merge_new_files(spark, target, source, ["id"]) == 1
    assert current() == {("a", "sent"), ("b", "paid"), ("c", "new")}
    assert spark.read.parquet(f"{target}/generation-0").count() == 6
