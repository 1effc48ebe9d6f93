"""Which sales activities came before a won deal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def credit_touches(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Split each deal's ``amount`` evenly over the account's activities from its creation to the end of its close day.

    Returns per ``activity_type`` the pairs of deal and activity (``touches``),
    the ``deals`` and the ``credited_amount``; deals without a touch form a row
    with a NULL type and 0 touches. ``deals`` needs ``opportunity_id``,
    ``account_id``, ``amount``, ``created_at`` and ``close_date``.

    Pairs are not listed, as a busy account would have very many. Whole days are
    looked up in the account's daily counts, of which there are no more than
    days and types; only on the creation day are single activities compared.
    """
    day = F.to_date("activity_ts").alias("day")
    daily = activities.groupBy("account_id", "activity_type", day).agg(F.count("*").alias("n"))
    calendar = daily.groupBy("account_id").agg(F.collect_list(F.struct("activity_type", "day", "n")).alias("days"))

    created = deals.withColumn("created_day", F.to_date("created_at"))
    within = F.filter("days", lambda d: (d["day"] > F.col("created_day")) & (d["day"] <= F.col("close_date")))
    later = created.join(calendar, "account_id").select("opportunity_id", F.inline(within))
    first = created.where("close_date >= created_day").join(
        activities.select("account_id", "activity_type", "activity_ts", day.alias("created_day")), ["account_id", "created_day"]
    )
    first = first.where("activity_ts >= created_at").groupBy("opportunity_id", "activity_type").agg(F.count("*").alias("n"))

    by_type = later.select("opportunity_id", "activity_type", "n").union(first)
    by_type = by_type.groupBy("opportunity_id", "activity_type").agg(F.sum("n").alias("n"))
    of_deal = by_type.groupBy("opportunity_id").agg(
        F.sum("n").alias("all"), F.collect_list(F.struct("activity_type", "n")).alias("types")
    )
    untouched = F.array(F.struct(F.lit(None).cast("string").alias("activity_type"), F.lit(0).cast("long").alias("n")))
    shares = deals.select("opportunity_id", "amount").join(of_deal, "opportunity_id", "left")
    shares = shares.select("amount", "all", F.inline(F.coalesce("types", untouched)))
    share = F.when(F.col("all").isNull(), F.col("amount")).otherwise(F.col("amount") * F.col("n") / F.col("all"))
    return shares.groupBy("activity_type").agg(
        F.sum("n").alias("touches"), F.count("*").alias("deals"), F.sum(share).alias("credited_amount")
    )
