"""Sales-pipeline marts over silver opportunities and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.codes import STAGE_PROBABILITY, lookup
from ledgerline.functions.dates import month_start
from ledgerline.functions.money import cents, cents_to_amount, safe_ratio

WON = "Closed Won"
LOST = "Closed Lost"
CLOSED_STAGES = (WON, LOST)


def opportunity_probability_check(opportunities: DataFrame) -> DataFrame:
    """Each opportunity's probability against the stage's fixed probability.

    The lookup is on exact stage text, so re-cased or padded stages get no
    expected value and never match.
    """
    expected = lookup("stage", STAGE_PROBABILITY, "long")
    return opportunities.select(
        "opportunity_id",
        "stage",
        "probability",
        expected.alias("expected_probability"),
        F.coalesce(F.col("probability") == expected, F.lit(False)).alias("matches"),
    )


def win_rate_by_close_month(opportunities: DataFrame) -> DataFrame:
    """Per close month: won and lost deals, won amount and win rate."""
    closed = opportunities.filter(F.col("stage").isin(*CLOSED_STAGES) & F.col("close_date").isNotNull())
    is_won = F.col("stage") == F.lit(WON)
    agg = closed.groupBy(month_start("close_date").alias("close_month")).agg(
        F.count_if(is_won).alias("won"),
        F.count_if(~is_won).alias("lost"),
        F.sum(F.when(is_won, cents("amount"))).alias("won_cents"),
    )
    return agg.select(
        "close_month",
        "won",
        "lost",
        cents_to_amount(F.coalesce("won_cents", F.lit(0))).alias("won_amount"),
        safe_ratio("won", F.col("won") + F.col("lost")).alias("win_rate"),
    ).orderBy("close_month")


def won_deal_value_by_tier(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account tier: won deals, won amount and average contract value.

    Won deals are aggregated per account first, so an account holding a
    large share of all deals is one row when it meets the account lookup.
    """
    won = opportunities.filter(F.col("stage") == F.lit(WON))
    per_account = won.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("won_deals"),
        F.sum(cents("amount")).alias("won_cents"),
        F.count("amount").alias("priced_deals"),
    )
    tiers = accounts.select("account_id", "tier")
    agg = per_account.join(tiers, "account_id", "left").groupBy("tier").agg(
        F.sum("won_deals").alias("won_deals"),
        F.sum("won_cents").alias("won_cents"),
        F.sum("priced_deals").alias("priced_deals"),
    )
    won_amount = cents_to_amount("won_cents")
    return agg.select(
        "tier",
        F.col("won_deals").cast("long").alias("won_deals"),
        won_amount.alias("won_amount"),
        safe_ratio(won_amount, "priced_deals").alias("avg_contract_value"),
    ).orderBy(F.asc_nulls_last("tier"))


def sales_cycle_days(opportunities: DataFrame) -> DataFrame:
    """Per close month of won deals: count, mean days from creation to close."""
    won = opportunities.filter((F.col("stage") == F.lit(WON)) & F.col("close_date").isNotNull())
    days = F.datediff(F.col("close_date"), F.to_date("created_at"))
    agg = won.groupBy(month_start("close_date").alias("close_month")).agg(
        F.count(F.lit(1)).alias("won"),
        F.avg(days).alias("avg_cycle_days"),
        F.sum(cents("amount")).alias("won_cents"),
    )
    return agg.select(
        "close_month", "won", "avg_cycle_days", cents_to_amount("won_cents").alias("won_amount")
    ).orderBy("close_month")


def opportunity_coverage(opportunities: DataFrame, targets: DataFrame | None = None, trailing: int = 3) -> DataFrame:
    """Open pipeline against a sales target, per close month.

    Open deals are those not in a closed stage. ``targets`` holds
    ``(close_month, target)``; without it, each month's target is the mean
    monthly won amount of the ``trailing`` preceding close months (a run-rate
    quota), NULL when there is no history. ``coverage_ratio`` is open pipeline
    over target.
    """
    dated = opportunities.filter(F.col("close_date").isNotNull()).withColumn(
        "close_month", month_start("close_date")
    )
    is_open = ~F.coalesce(F.col("stage").isin(*CLOSED_STAGES), F.lit(False))
    prob = F.coalesce(F.col("probability"), F.lit(0))
    monthly = dated.groupBy("close_month").agg(
        F.count_if(is_open).alias("open_opportunities"),
        F.sum(F.when(is_open, cents("amount"))).alias("open_cents"),
        F.sum(F.when(is_open, cents("amount") * prob)).alias("weighted_cents_pct"),
        F.sum(F.when(F.col("stage") == F.lit(WON), cents("amount"))).alias("won_cents"),
    )
    won_amount = cents_to_amount(F.coalesce("won_cents", F.lit(0)))
    monthly = monthly.withColumn("won_amount", won_amount)
    if targets is None:
        # One row per close month: a single ordered window over a small mart.
        w = Window.orderBy("close_month").rowsBetween(-trailing, -1)
        monthly = monthly.withColumn("target", F.avg("won_amount").over(w))
    else:
        monthly = monthly.join(targets.select("close_month", "target"), "close_month", "left")
    open_pipeline = cents_to_amount(F.coalesce("open_cents", F.lit(0)))
    return monthly.select(
        "close_month",
        "open_opportunities",
        open_pipeline.alias("open_pipeline"),
        (F.coalesce("weighted_cents_pct", F.lit(0)).cast("double") / F.lit(10000.0)).alias(
            "weighted_open_pipeline"
        ),
        "won_amount",
        F.col("target").cast("double").alias("target"),
        safe_ratio(open_pipeline, "target").alias("coverage_ratio"),
    ).orderBy("close_month")
