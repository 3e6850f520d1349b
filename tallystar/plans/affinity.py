"""What is bought together, and how users compare with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import money
from tallystar.plans.reports import DEFAULT_K
from tallystar.session import stored

GRADES = 5


def tracks_bought_together(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each track the ``k`` others that most orders hold beside it, ties to
    the smaller id, with ``lift``: how many times as often the two meet as they
    would if orders held tracks independently.

    An order holds a track once, however many lines it has of it. Each pair of
    an order is counted once, map-side, and turned round after counting, so a
    best-selling track sends one row per partner and task, not one per order."""
    baskets = stored(
        fact.where("invoice_id is not null and track_id is not null").select("invoice_id", "track_id").distinct(), "baskets"
    )
    orders = baskets.agg(F.count_distinct("invoice_id")).first()[0]
    others = baskets.withColumnRenamed("track_id", "other_track_id")
    pairs = (
        baskets.join(others, "invoice_id")
        .where("track_id < other_track_id")
        .groupBy("track_id", "other_track_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    way = lambda track, other: F.struct(F.col(track).alias("track_id"), F.col(other).alias("other_track_id"))
    both = F.explode(F.array(way("track_id", "other_track_id"), way("other_track_id", "track_id")))
    order = Window.partitionBy("track_id").orderBy(F.desc("orders_together"), "other_track_id")
    best = (
        pairs.select(both.alias("pair"), "orders_together")
        .select("pair.*", "orders_together")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    held = baskets.groupBy("track_id").agg(F.count(F.lit(1)).cast("double").alias("held"))
    held_other = held.toDF("other_track_id", "held_other")
    return (
        best.join(held, "track_id")
        .join(held_other, "other_track_id")
        .select(
            "track_id",
            "rank",
            "other_track_id",
            "orders_together",
            (F.col("orders_together") * F.lit(float(orders)) / (F.col("held") * F.col("held_other"))).alias("lift"),
        )
    )


def recommend_tracks(fact: DataFrame, partners: DataFrame, n: int = DEFAULT_K) -> DataFrame:
    """The ``n`` tracks that each user hasn't bought and that go best with what
    they have, ties to the smaller id.

    ``partners`` comes from ``tracks_bought_together``. A track scores the orders
    it shares with each of the user's tracks that has it as partner; ``based_on``
    counts these. A user's tracks are summed per candidate where they are joined,
    so a user with many of them sends one row per candidate and task."""
    bought = stored(
        fact.where("user_id is not null and track_id is not null").select("user_id", "track_id").distinct(), "bought"
    )
    candidates = (
        bought.join(partners.select("track_id", "other_track_id", "orders_together"), "track_id")
        .groupBy("user_id", F.col("other_track_id").alias("track_id"))
        .agg(F.sum("orders_together").alias("score"), F.count(F.lit(1)).alias("based_on"))
        .join(bought, ["user_id", "track_id"], "left_anti")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "track_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "track_id", "score", "based_on")


def _grade_borders(values: DataFrame) -> dict[str, list]:
    """For each ``measure`` the values that a user must exceed to reach the next
    grade, worst first. ``values`` has measure, value and users.

    Distinct values are dealt to tasks in order, so that each task numbers its own
    range once it knows how many users the ranges before it hold. No task sees
    all values, and one that many users share is a single row."""
    ranges = stored(values.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()), "grades")
    of_measure = Window.partitionBy("measure")
    sizes = (
        ranges.groupBy("measure", "range")
        .agg(F.sum("users").alias("held"))
        .withColumn("total", F.sum("held").over(of_measure))
        .withColumn("before", F.sum("held").over(of_measure.orderBy("range")) - F.col("held"))
    )
    within = F.sum("users").over(Window.partitionBy("measure", "range").orderBy("value"))
    placed = ranges.join(sizes, ["measure", "range"]).withColumn("place", F.col("before") + within)
    # The grade rises where the users up to a value make up another fifth.
    borders = [F.min(F.when(F.col("place") * GRADES >= F.col("total") * g, F.col("value"))) for g in range(1, GRADES)]
    return {r["measure"]: r["borders"] for r in placed.groupBy("measure").agg(F.array(*borders).alias("borders")).collect()}


def user_rfm_scores(fact: DataFrame) -> DataFrame:
    """Every user with a dated purchase, graded from 1 to 5 on how recently, how
    often and for how much they bought.

    A grade is one more than the whole fifths of all users who are strictly
    worse, so equal users have equal grades. Orders and spend count undated rows
    too; recency is measured to the last date of the whole fact."""
    sums = stored(
        fact.groupBy("user_id").agg(
            F.max("event_date").alias("last_date"),
            F.count_distinct("invoice_id").alias("orders"),
            F.coalesce(F.sum(money(F.col("total_amount"))), F.lit(0)).alias("spend"),
        ),
        "user-sums",
    )
    last = sums.agg(F.max("last_date")).first()[0]
    users = sums.where("user_id is not null and last_date is not null").withColumn(
        "recency_days", F.date_diff(F.lit(last).cast("date"), "last_date")
    )
    worth = {"recency": -F.col("recency_days"), "frequency": F.col("orders"), "monetary": F.col("spend")}
    kind = sums.schema["spend"].dataType
    measured = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast(kind).alias("value")) for m, v in worth.items()])
    values = users.select(F.explode(measured).alias("one")).groupBy("one.measure", "one.value").agg(F.count(F.lit(1)).alias("users"))
    borders = _grade_borders(values)
    grade = lambda m: sum(((worth[m].cast(kind) > F.lit(b)).cast("int") for b in borders.get(m, [])), F.lit(1))
    return users.select(
        "user_id", "recency_days", "orders", F.col("spend").cast("double").alias("spend"), *[grade(m).alias(f"{m}_score") for m in worth]
    )
