import datetime as dt

from ledgerline.operators.inventory import daily_stock_balance, signed_movements


def test_balances_match_brute_force(spark):
    t = dt.datetime
    rows = [
        ("m1", t(2024, 1, 1, 9), "W1", "P1", "RECEIPT", 10),
        ("m2", t(2024, 1, 1, 12), "W1", "P1", "SHIP", 3),
        ("m3", t(2024, 1, 3, 8), "W1", "P1", "TRANSFER_OUT", 2),
        ("m4", t(2024, 1, 2, 8), "W1", "P1", "ADJUSTMENT", 1),
        ("m5", t(2024, 1, 2, 8), "W2", "P1", "TRANSFER_IN", 4),
    ]
    df = spark.createDataFrame(rows, "movement_id string, movement_ts timestamp_ntz, warehouse_id string,"
                                     " product_id string, movement_type string, quantity long")
    deltas = {r.movement_id: r.qty_delta for r in signed_movements(df).collect()}
    assert deltas == {"m1": 10, "m2": -3, "m3": -2, "m4": 1, "m5": 4}
    got = [(r.warehouse_id, r.day.day, r.net_change, r.balance) for r in daily_stock_balance(df).collect()]
    assert got == [("W1", 1, 7, 7), ("W1", 2, 1, 8), ("W1", 3, -2, 6), ("W2", 2, 4, 4)]
