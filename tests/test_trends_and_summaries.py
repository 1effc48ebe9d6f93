import datetime as dt

import pytest

from ledgerline.operators import summaries, trends
from ledgerline.operators.insights import executive_insights


def months(n):
    return [dt.date(2024 + (i // 12), i % 12 + 1, 1) for i in range(n)]


def revenue(spark, values):
    rows = [(m, v, 10 if v is not None else None, v / 10 if v is not None else None)
            for m, v in zip(months(len(values)), values)]
    return spark.createDataFrame(rows, "month date, total_revenue double, total_orders bigint, aov double")


def test_change_rolling_and_index(spark):
    out = trends.revenue_trends(revenue(spark, [100.0, 150.0, 50.0, 100.0])).collect()
    assert [r.revenue_mom_pct for r in out] == [None, 0.5, pytest.approx(-2 / 3), 1.0]
    assert [r.revenue_3m_rolling for r in out] == [100.0, 125.0, 100.0, 100.0]
    assert [r.revenue_index_100 for r in out] == [100.0, 150.0, 50.0, 100.0]


def test_change_skips_nulls_and_zero_base_alerts(spark):
    t = trends.revenue_trends(revenue(spark, [10.0, None, 20.0, 0.0, 5.0]))
    assert [r.revenue_mom_pct for r in t.collect()] == [None, None, 1.0, -1.0, None]
    alerts = summaries.revenue_alerts(t).collect()
    assert [r.month for r in alerts] == months(5)[2:]


def margin(spark, values):
    rows = [(m, 1.0, 1.0, 1.0, v) for m, v in zip(months(len(values)), values)]
    return spark.createDataFrame(rows, "month date, sales double, cogs double, gross_margin double,"
                                       " gross_margin_pct double")


def test_bands_and_status(spark):
    out = trends.margin_bands(margin(spark, [1.0, 2.0, 3.0])).collect()
    assert (out[0].margin_lower_band, out[0].margin_upper_band) == (1.0, 3.0)
    assert {r.margin_status for r in out} == {trends.WITHIN}
    single = trends.margin_bands(margin(spark, [0.3])).first()
    assert (single.margin_lower_band, single.margin_status) == (None, trends.WITHIN)
    wide = trends.margin_bands(margin(spark, [0.1, 0.5, 0.5, 0.5, 0.9]))
    assert [r.margin_status for r in summaries.margin_alerts(wide).collect()] == [trends.BELOW, trends.ABOVE]


def test_bands_per_series(spark):
    rows = [("a", m, 1.0, 1.0, 1.0, v) for m, v in zip(months(3), [1.0, 2.0, 3.0])]
    rows += [("b", m, 1.0, 1.0, 1.0, v) for m, v in zip(months(2), [10.0, 20.0])]
    df = spark.createDataFrame(rows, "k string, month date, sales double, cogs double, gross_margin double,"
                                     " gross_margin_pct double")
    out = {(r.k, r.month): r for r in trends.margin_bands(df, by=["k"]).collect()}
    assert out[("a", months(1)[0])].margin_upper_band == 3.0
    assert out[("b", months(2)[1])].margin_mom_pct == 1.0


def stages(spark, amounts):
    rows = [(s, 1, a, 50.0) for s, a in amounts]
    return spark.createDataFrame(rows, "stage string, opp_count bigint, pipeline_amount double, avg_probability double")


def test_stage_shares_and_concentration(spark):
    shares = trends.opportunity_stage_shares(stages(spark, [("A", 35.0), ("B", 25.0), ("C", 40.0)]))
    assert sum(r.pipeline_share_pct for r in shares.collect()) == pytest.approx(1.0)
    assert [r.stage for r in summaries.stage_concentration_alerts(shares).collect()] == ["C"]
    s = summaries.opportunity_summary(shares).first()
    assert (s.largest_stage, s.largest_stage_amount, s.total_pipeline_amount) == ("C", 40.0, 100.0)
    assert s.total_weighted_pipeline == pytest.approx(50.0)


def test_extremes_skip_nulls_and_tie_to_earliest(spark):
    rev = revenue(spark, [5.0, 5.0, None])
    marg = margin(spark, [None, None])
    out = {(r.measure, r.extreme): (r.month, r.value) for r in summaries.extreme_months(rev, marg).collect()}
    jan = months(1)[0]
    assert out[("total_revenue", "max")] == (jan, 5.0) and out[("total_revenue", "min")] == (jan, 5.0)
    assert out[("gross_margin_pct", "max")] == (None, None)


def test_top_and_latest_months(spark):
    rev = revenue(spark, [1.0, 3.0, None, 3.0, 2.0])
    top = [r.month for r in summaries.top_revenue_months(rev, 3).collect()]
    assert top == [months(5)[1], months(5)[3], months(5)[4]]
    assert [r.month for r in summaries.latest_months(rev, 2).collect()] == months(5)[3:]


def test_summaries_and_long_form(spark):
    rev = revenue(spark, [100.0, 300.0])
    r = summaries.revenue_summary(rev).first()
    assert (r.months_observed, r.total_revenue_sum, r.avg_monthly_revenue, r.latest_month_revenue) == (
        2, 400.0, 200.0, 300.0)
    bands = trends.margin_bands(margin(spark, [0.3, 0.4]))
    shares = trends.opportunity_stage_shares(stages(spark, [("A", 1.0)]))
    long = summaries.summary_long(summaries.revenue_summary(rev), summaries.margin_summary(bands),
                                  summaries.opportunity_summary(shares)).collect()
    assert len(long) == 22
    stage_row = [x for x in long if x.metric == "largest_stage"][0]
    assert (stage_row.value, stage_row.text_value) == (None, "A")
    assert summaries.revenue_summary(rev.limit(0)).first().total_revenue_sum == 0.0


def test_insights_have_every_figure(spark):
    rev = revenue(spark, [1669951.4, 1200.0])
    bands = trends.margin_bands(margin(spark, [0.33512, 0.30]))
    shares = trends.opportunity_stage_shares(stages(spark, [("Discovery", 1000.0), ("Won", 500.0)]))
    rows = executive_insights(rev, bands, shares).collect()
    assert [r.position for r in rows] == list(range(1, 8))
    assert rows[0].figures == "2024-01 $1,669,951"
    assert rows[4].figures == "2024-01 33.5% 2024-02 30.0%"
    assert rows[5].figures == "Discovery $1,000"
    for r in rows:
        for figure in r.figures.split(" "):
            assert figure in r.insight
