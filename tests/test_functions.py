import datetime as dt

from ledgerline.functions import (
    cents,
    date_key,
    format_money,
    format_month,
    format_pct,
    hours_between,
    lookup,
    parse_iso_date,
    signed_quantity,
    STAGE_PROBABILITY,
)


def test_strict_iso_dates(spark):
    values = ["2024-01-05", "2024-01-05T10:00:00", "2024-02-30", "2024", "", " 2024-01-05", "2025/03/04",
              "03/04/2025", "N/A", None, "2024-02-29", "2024-01-05 junk", "2024-01-05T25:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, None, None, None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_date_key_and_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(date_key("d")).collect()] == [20250309, None]


def test_hours_between_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "select timestamp_ntz'2024-03-10 01:00:00' a, timestamp_ntz'2024-03-10 04:00:01' b"
        )
        assert df.select(hours_between("a", "b")).first()[0] == (3 * 3600 + 1) / 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cents_are_exact(spark):
    df = spark.createDataFrame([(19.99,), (0.1,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [1999, 10, None, None]


def test_formats_round_half_even(spark):
    df = spark.createDataFrame([(1669951.4, 0.33512, dt.date(2024, 7, 1)), (2.5, 0.00125, dt.date(2026, 3, 1))],
                               "m double, p double, d date")
    rows = df.select(format_money("m"), format_pct("p"), format_month("d")).collect()
    assert [tuple(r) for r in rows] == [("$1,669,951", "33.5%", "2024-07"), ("$2", "0.1%", "2026-03")]


def test_code_tables(spark):
    df = spark.createDataFrame([("Discovery",), ("discovery",), (None,), ("Closed Lost",)], "s string")
    assert [r[0] for r in df.select(lookup("s", STAGE_PROBABILITY, "long")).collect()] == [25, None, None, 0]
    mv = spark.createDataFrame([("RECEIPT", 5), ("SHIP", 5), ("TRANSFER_IN", -2), ("ADJUSTMENT", 1),
                                ("TRANSFER_OUT", 3)], "t string, q long")
    assert [r[0] for r in mv.select(signed_quantity("t", "q")).collect()] == [5, -5, 2, 1, -3]
