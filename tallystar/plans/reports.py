"""Revenue and top-k reports over the star schema.

The reports are defined on the fact and its dimensions. Two rewrites keep their
plans small at scale without changing any result:

* The date dimension spans every day from the fact's first to last event date,
  so a fact row with a date matches exactly one calendar row and a row without
  one matches none. Reports therefore compute the calendar attributes from
  ``event_date`` with the same column functions that build the dimension, and
  drop undated rows, instead of joining the calendar.
* A dimension is itself an aggregate of the fact, so a report that needs one of
  its attributes does not join it. The fact is read once and summed by the key
  and that attribute together (combined map-side), and the attribute's final
  value is found among the few sums of each key. A best-selling track or a large
  account is then one partial sum per task rather than a hot join key.

Sums of money stay exact decimals until the final aggregate and are returned
as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.calendar import is_weekend, iso_week_start, month_name
from tallystar.functions.dates import parse_datetime_text
from tallystar.functions.keys import line_amount, with_default
from tallystar.functions.money import MONEY_PRECISION, MONEY_SCALE, money
from tallystar.plans.dimensions import TRACK_KEYS

DEFAULT_K = 10
_DECIMAL = f"decimal({MONEY_PRECISION + 10},{MONEY_SCALE})"


def _money_sum(column: str = "total_amount") -> F.Column:
    """Exact decimal sum of non-null amounts (null if none)."""
    return F.sum(money(F.col(column)))


def _to_double(column: str) -> F.Column:
    return F.col(column).cast("double")


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows that have an event date, as the calendar join keeps them."""
    return fact.where(F.col("event_date").isNotNull())


def revenue_by_month_country(fact: DataFrame) -> DataFrame:
    """``year, month, month_name, country, revenue`` with the country the user
    dimension gives; ordered by month, then revenue descending."""
    sums = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.year("event_date").alias("year"), F.month("event_date").alias("month"), "country")
        .agg(_money_sum().alias("revenue"))
    )
    # A user's country comes from all of that user's rows, undated ones too.
    settled = sums.withColumn("country", F.max("country").over(Window.partitionBy("user_id")))
    out = settled.where(F.col("year").isNotNull()).groupBy("year", "month", "country").agg(F.sum("revenue").alias("revenue"))
    return out.select(
        "year",
        "month",
        month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "country",
        _to_double("revenue").alias("revenue"),
    ).orderBy("year", "month", F.desc_nulls_last("revenue"), F.asc_nulls_last("country"))


def top_users(dim_user: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` users with the greatest total spend."""
    return (
        dim_user.select("user_id", "country", "city", "total_spend")
        .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("user_id"))
        .limit(k)
    )


def weekend_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and events on weekend days versus weekdays, dated rows only."""
    out = dated(fact).groupBy(is_weekend(F.col("event_date")).alias("is_weekend")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("events")
    )
    return out.select("is_weekend", _to_double("revenue").alias("revenue"), "events")


def top_tracks(dim_track: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best-selling (track, album, artist) rows by revenue."""
    return (
        dim_track.select(*TRACK_KEYS, "total_revenue", "total_events")
        .orderBy(F.desc_nulls_last("total_revenue"), *[F.asc_nulls_last(k_) for k_ in TRACK_KEYS])
        .limit(k)
    )


def monthly_track_revenue_rows(fact: DataFrame, dim_track: DataFrame | None = None) -> DataFrame:
    """The rows of ``monthly_track_revenue`` without its ordering, for plans
    that rank or aggregate them further and need no global sort.

    A fact row counts once for every row its track has in the track dimension,
    that is, for every album and artist the track was sold under. The sums per
    track are therefore multiplied by the number of those listings. They are read
    from ``dim_track``, if it is stored; few tracks have several, so the sums needn't
    be shuffled again to find them."""
    sold = fact.where(F.col("track_id").isNotNull())
    month = [F.year("event_date").alias("year"), F.month("event_date").alias("month")]
    if dim_track is not None:
        several = dim_track.groupBy("track_id").agg(F.count(F.lit(1)).alias("listings")).where("listings > 1")
        sums = dated(sold).groupBy("track_id", *month).agg(_money_sum().alias("revenue"))
        monthly = sums.join(several, "track_id", "left").withColumn("listings", F.coalesce("listings", F.lit(1)))
    else:
        sums = sold.groupBy(*TRACK_KEYS, *month).agg(_money_sum().alias("revenue"))
        listings = F.size(F.collect_set(F.struct("album_id", "artist_id")).over(Window.partitionBy("track_id")))
        monthly = (
            sums.withColumn("listings", listings)
            .where(F.col("year").isNotNull())
            .groupBy("year", "month", "track_id", "listings")
            .agg(F.sum("revenue").alias("revenue"))
        )
    return monthly.select(
        "year",
        "month",
        "track_id",
        (F.col("revenue") * F.col("listings").cast("decimal(20,0)")).cast("double").alias("revenue"),
    )


def monthly_track_revenue(fact: DataFrame, dim_track: DataFrame | None = None) -> DataFrame:
    """Revenue of every track sold in each month, with no limit, ordered by
    month, then revenue descending, then track."""
    return monthly_track_revenue_rows(fact, dim_track).orderBy(
        "year", "month", F.desc_nulls_last("revenue"), F.asc_nulls_last("track_id")
    )


def top_tracks_per_month(monthly: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For each month the ``k`` tracks with the greatest revenue, ranked 1..k.

    A ``row_number`` filter lets Spark limit each month's rows within every
    task before the shuffle, so a month never sends more than ``k`` rows per
    task to the final ranking."""
    w = Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("track_id"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "track_id", "revenue")
    )


def daily_revenue_calendar(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """Revenue and events for every day of the calendar spine, zero on days
    without sales."""
    daily = dated(fact).groupBy(F.col("event_date").alias("date_key")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("events")
    )
    out = spine.join(daily, "date_key", "left")
    return out.select(
        "date_key",
        F.coalesce(F.col("revenue"), F.lit(0).cast(_DECIMAL)).cast("double").alias("revenue"),
        F.coalesce(F.col("events"), F.lit(0).cast("bigint")).alias("events"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, events, orders and buying users per calendar month."""
    out = (
        dated(fact)
        .groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"))
        .agg(
            _money_sum().alias("revenue"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("invoice_id").alias("orders"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    return out.select("year", "month", _to_double("revenue").alias("revenue"), "events", "orders", "users")


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and events per week running Monday to Sunday."""
    out = dated(fact).groupBy(iso_week_start(F.col("event_date")).alias("week_start")).agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("events")
    )
    return out.select("week_start", _to_double("revenue").alias("revenue"), "events")


def revenue_by_country(fact: DataFrame) -> DataFrame:
    """Lifetime revenue, users and events per country, each user counted under
    the country the user dimension gives."""
    sums = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "country")
        .agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("events"))
    )
    per_user = sums.groupBy("user_id").agg(
        F.max("country").alias("country"), F.sum("revenue").alias("revenue"), F.sum("events").alias("events")
    )
    out = per_user.groupBy("country").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("users"), F.sum("events").alias("events")
    )
    return out.select(
        "country", _to_double("revenue").alias("revenue"), "users", F.col("events").cast("bigint").alias("events")
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("country"))


def revenue_by_artist(fact: DataFrame) -> DataFrame:
    """Revenue, events, distinct tracks and orders per artist."""
    out = fact.groupBy("artist_id").agg(
        _money_sum().alias("revenue"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("invoice_id").alias("orders"),
    )
    return out.select("artist_id", _to_double("revenue").alias("revenue"), "events", "tracks", "orders")


def revenue_by_album(fact: DataFrame) -> DataFrame:
    """Revenue, events and distinct tracks per album."""
    out = fact.groupBy("album_id").agg(
        _money_sum().alias("revenue"), F.count(F.lit(1)).alias("events"), F.count_distinct("track_id").alias("tracks")
    )
    return out.select("album_id", _to_double("revenue").alias("revenue"), "events", "tracks")


def top_artists(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` artists with the greatest revenue."""
    out = (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("events"))
        .select("artist_id", _to_double("revenue").alias("revenue"), "events")
    )
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("artist_id")).limit(k)


def new_customers_by_month(dim_user: DataFrame) -> DataFrame:
    """Users per calendar month of their first purchase."""
    first = F.col("first_event_date")
    return (
        dim_user.where(F.col("user_id").isNotNull() & first.isNotNull())
        .groupBy(F.year(first).alias("year"), F.month(first).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def active_users_by_month(fact: DataFrame) -> DataFrame:
    """Exact number of distinct buying users per calendar month."""
    return (
        dated(fact)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def buyers_trailing_year(fact: DataFrame) -> DataFrame:
    """Exact number of distinct buyers in the twelve months up to each month, for
    every month from the fact's first to its last.

    The buyers of a month are bits of bitmaps, one for each 32,768 ids. Each
    bitmap counts for twelve months, and the bitmaps of a month are united, so the
    fact is read once and no buyer is shuffled twelve times. Ids should lie close
    together: a bitmap takes 4 KB, however few of its ids occur."""
    month = F.trunc("event_date", "month")
    buyers = dated(fact).where(F.col("user_id").isNotNull()).select(month.alias("month"), "user_id").distinct()
    monthly = buyers.groupBy("month", F.bitmap_bucket_number("user_id").alias("ids")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("bought")
    )
    counted = monthly.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11)))).select(
        F.add_months("month", F.col("ahead")).alias("month"), "ids", "bought"
    )
    united = counted.groupBy("month", "ids").agg(F.bitmap_count(F.bitmap_or_agg("bought")).alias("buyers"))
    totals = united.groupBy("month").agg(F.sum("buyers").alias("buyers"))
    bounds = dated(fact).agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first is not null")
    months = bounds.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(totals, "month", "left").select(
        F.year("month").alias("year"), F.month("month").alias("month"), F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers")
    )


# Size of the distinct-count sketches, as log2 of the register count. Small
# groups keep a list of 26-bit hashes, which is exact up to rare collisions;
# groups past about 1,500 distinct values switch to 2**14 registers, a relative
# standard error near 0.8%, so estimates fall well inside a 5% error.
SKETCH_LG_K = 14


def _distinct_estimate(column: str, lg_k: int) -> F.Column:
    """Estimated distinct non-null values of ``column`` from a mergeable
    HyperLogLog sketch: each task builds a sketch per group and only the
    sketches are shuffled, never the values themselves."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_active_users_by_month(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct buying users per month, estimated from sketches."""
    return (
        dated(fact)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"))
        .agg(_distinct_estimate("user_id", lg_k).alias("users_estimate"))
    )


def approx_orders_per_track(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct orders per track estimated from sketches; a track whose
    invoice ids are all null estimates 0."""
    return fact.groupBy("track_id").agg(
        F.coalesce(_distinct_estimate("invoice_id", lg_k), F.lit(0.0)).alias("orders_estimate")
    )


def trial_users_by_country(dim_user: DataFrame) -> DataFrame:
    """Users and trial users per user-dimension country."""
    return (
        dim_user.where(F.col("user_id").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("is_trial_user"), F.lit(1))).alias("trial_users"),
        )
    )


def user_order_value(fact: DataFrame) -> DataFrame:
    """Each user's spend per distinct order."""
    out = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_money_sum().alias("spend"), F.count_distinct("invoice_id").alias("total_orders"))
    )
    return out.select(
        "user_id",
        _to_double("spend").alias("total_spend"),
        "total_orders",
        F.when(F.col("total_orders") > 0, F.col("spend").cast("double") / F.col("total_orders")).alias("spend_per_order"),
    )


def invoice_size_distribution(fact: DataFrame) -> DataFrame:
    """How many invoices have each number of fact rows."""
    sizes = fact.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("invoices"))


def revenue_reconciliation(
    fact: DataFrame,
    dim_user: DataFrame,
    dim_track: DataFrame,
    by_month_country: DataFrame,
    weekend: DataFrame,
    monthly_tracks: DataFrame,
) -> DataFrame:
    """Revenue and event totals of the fact, both entity dimensions and three
    reports side by side, one row per source, so that a reader can check the
    laws that tie them together. Each total is a one-row aggregate."""

    def total(df: DataFrame, source: str, revenue: str, events: str | None) -> DataFrame:
        ev = F.sum(events).cast("bigint") if events else F.lit(None).cast("bigint")
        return df.agg(
            F.lit(source).alias("source"),
            F.sum(money(F.col(revenue))).cast("double").alias("revenue"),
            ev.alias("events"),
        )

    parts = [
        fact.agg(
            F.lit("fact").alias("source"),
            _money_sum().cast("double").alias("revenue"),
            F.count(F.lit(1)).alias("events"),
        ),
        total(dim_user, "dim_user", "total_spend", "total_events"),
        total(dim_track, "dim_track", "total_revenue", "total_events"),
        total(by_month_country, "revenue_by_month_country", "revenue", None),
        total(weekend, "weekend_revenue", "revenue", "events"),
        total(monthly_tracks, "monthly_track_revenue", "revenue", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _revenue_by_track_attribute(
    fact: DataFrame, track: DataFrame, lookup: DataFrame, key: str, out_id: str, out_name: str
) -> DataFrame:
    """Revenue, events and distinct tracks sold per value of one catalog
    attribute of the track (``key``, a column of both ``track`` and
    ``lookup``), named from ``lookup``'s ``Name``.

    The fact carries no such attribute, so each fact row takes its track's
    value from the catalog (left lookup: a track missing from the catalog, or
    one without a value, falls in the null group). The fact is first summed per
    track, combined map-side, so the lookup joins one row per track sold, and
    the best-selling track is one partial sum per task, not a hot join key."""
    per_track = fact.groupBy("track_id").agg(_money_sum().alias("revenue"), F.count(F.lit(1)).alias("events"))
    values = track.select(F.col("TrackId").alias("track_id"), F.col(key).alias(out_id)).join(
        lookup.select(F.col(key).alias(out_id), F.col("Name").alias(out_name)), out_id, "left"
    )
    joined = per_track.join(values, "track_id", "left")
    out = joined.groupBy(out_id, out_name).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("events").alias("events"),
        F.count("track_id").alias("tracks"),
    )
    return out.select(
        out_id, out_name, _to_double("revenue").alias("revenue"), F.col("events").cast("bigint"), "tracks"
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last(out_id))


def revenue_by_genre(fact: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Revenue, events and distinct tracks sold per catalog genre, the genre
    looked up from each fact row's track."""
    return _revenue_by_track_attribute(fact, track, genre, "GenreId", "genre_id", "genre_name")


def revenue_by_media_type(fact: DataFrame, track: DataFrame, media_type: DataFrame) -> DataFrame:
    """Revenue, events and distinct tracks sold per media type (file format),
    the media type looked up from each fact row's track."""
    return _revenue_by_track_attribute(fact, track, media_type, "MediaTypeId", "media_type_id", "media_type_name")


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per calendar month, the users who bought, those who placed two or more
    distinct orders, and the share of repeat buyers among them.

    Rows are first reduced to distinct (month, user, order) triples, combined
    map-side, so a large account contributes one row per order rather than one
    per line to the shuffles that follow."""
    orders = (
        dated(fact)
        .where(F.col("user_id").isNotNull() & F.col("invoice_id").isNotNull())
        .select(F.year("event_date").alias("year"), F.month("event_date").alias("month"), "user_id", "invoice_id")
        .distinct()
    )
    per_user = orders.groupBy("year", "month", "user_id").agg(F.count(F.lit(1)).alias("orders"))
    out = per_user.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_buyers"),
    )
    return out.select(
        "year", "month", "buyers", "repeat_buyers",
        (F.col("repeat_buyers").cast("double") / F.col("buyers")).alias("repeat_rate"),
    )


def refunds_by_month(fact: DataFrame) -> DataFrame:
    """Refund lines (negative quantity) per calendar month: how many, the
    amount they take back (a negative sum) and the orders and users involved."""
    refunds = dated(fact).where(F.col("quantity") < 0)
    out = refunds.groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("refund_lines"),
        _money_sum().alias("refunded"),
        F.count_distinct("invoice_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )
    return out.select("year", "month", "refund_lines", _to_double("refunded").alias("refunded_amount"), "orders", "users")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """How many of the users who first bought in one month buy again in each
    later month, and what they spend.

    Rows are summed per user and month before a user's first month is looked
    up, so the window sees at most one row per month of each user."""
    month = F.trunc("event_date", "month")
    bought = (
        dated(fact)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", month.alias("month"))
        .agg(_money_sum().alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = bought.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("revenue").alias("revenue")
    )
    # Everyone in a cohort bought in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
        _to_double("revenue").alias("revenue"),
    )


def sales_by_support_rep(staff: DataFrame, customer: DataFrame, invoice: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, orders and revenue per support representative. Sales whose
    invoice, customer or representative is unknown fall in the null row.

    Lines are summed per invoice and invoices per customer before each lookup,
    so a large order or account is never a hot join key."""
    amount = line_amount(with_default(F.col("Quantity"), 1), F.col("UnitPrice"))
    per_invoice = lines.groupBy("InvoiceId").agg(F.sum(money(amount)).alias("revenue"))
    per_customer = (
        per_invoice.join(invoice.select("InvoiceId", "CustomerId"), "InvoiceId", "left")
        .groupBy("CustomerId")
        .agg(F.sum("revenue").alias("revenue"), F.count("InvoiceId").alias("orders"))
    )
    reps = customer.select("CustomerId", F.col("SupportRepId").alias("support_rep_id"))
    sales = per_customer.join(reps, "CustomerId", "left").select("support_rep_id", F.lit(0).alias("customers"), "orders", "revenue")
    served = reps.select("support_rep_id", F.lit(1).alias("customers"), F.lit(0).alias("orders"), F.lit(None).cast(_DECIMAL).alias("revenue"))
    totals = sales.unionByName(served).groupBy("support_rep_id").agg(
        F.sum("customers").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    names = staff.select(
        F.col("StaffId").alias("support_rep_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        F.col("Title").alias("title"),
    )
    return totals.join(names, "support_rep_id", "left").select(
        "support_rep_id", "first_name", "last_name", "title", "customers", "orders",
        F.coalesce(_to_double("revenue"), F.lit(0.0)).alias("revenue"),
    )


# Invoice ids per window partition when neighbouring invoices are compared.
IDS_PER_BLOCK = 100_000


def late_invoices_by_month(invoice: DataFrame, lines: DataFrame, min_days: int = 30, reach: int = 10) -> DataFrame:
    """Invoices entered late, per month of entry, with the revenue they add to
    months already reported.

    Ids are handed out in order of entry, so an invoice was entered around the
    middle date of the others whose ids lie within ``reach`` of its own. It is
    late if its own date is over ``min_days`` days before that. Ids are cut into
    blocks, each with the few ids beyond its borders, so that no task has to
    sort all invoices."""
    key, block = F.col("InvoiceId"), lambda c: F.floor(c / IDS_PER_BLOCK)
    dates = invoice.select("InvoiceId", parse_datetime_text(F.col("InvoiceDate")).cast("date").alias("day"))
    blocks = F.array_distinct(F.array(block(key - reach), block(key), block(key + reach)))
    near = dates.where(F.col("day").isNotNull()).withColumn("block", F.explode(blocks))
    by_id = Window.partitionBy("block").orderBy("InvoiceId")
    others = F.sort_array(
        F.concat(
            F.collect_list("day").over(by_id.rangeBetween(-reach, -1)),
            F.collect_list("day").over(by_id.rangeBetween(1, reach)),
        )
    )
    middle = F.get("others", F.floor((F.size("others") - 1) / 2).cast("int"))
    judged = (
        near.withColumn("others", others)
        .where(F.col("block") == block(key))
        .select("InvoiceId", "day", F.coalesce(middle, F.col("day")).alias("entered"))
        .withColumn("late", F.date_diff("entered", "day") > min_days)
    )
    amount = line_amount(with_default(F.col("Quantity"), 1), F.col("UnitPrice"))
    amounts = lines.groupBy("InvoiceId").agg(F.sum(money(amount)).alias("amount"))
    out = judged.join(amounts, "InvoiceId", "left").groupBy(F.year("entered").alias("year"), F.month("entered").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("late").alias("late_invoices"),
        F.sum(F.when(F.col("late"), F.col("amount"))).alias("late_revenue"),
    )
    return out.withColumn("late_revenue", F.coalesce(_to_double("late_revenue"), F.lit(0.0)))
