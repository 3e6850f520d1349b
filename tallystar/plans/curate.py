"""The curated purchase-event table (silver): one row per invoice line.

Invoice lines are denormalised with their invoice, the invoice's customer, the
track, the track's album and the album's artist, all through left lookups, and
shaped into the sixteen curated columns. Dates stay ISO text at this layer.

Plan shape, chosen for large data:

* The invoice is joined to its customer, and the track to its album and artist,
  before either meets the lines. Left joins chained on the lookup side give the
  same rows. A small catalog is broadcast, so the lines are shuffled only once, to
  their invoice. They meet a large one first, while they hold little more than ids,
  and the texts of the invoice last, so no shuffle carries these texts.
* The trial flag needs each user's spend over all of that user's rows. Lines are
  summed per invoice and invoices per user, so the flag is known before the
  invoice meets its lines, and the finished rows are neither stored nor shuffled
  to find it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import format_date_text, format_timestamp_text, parse_datetime_text
from tallystar.functions.keys import composite_key, line_amount, threshold_flag, with_default
from tallystar.functions.money import MONEY_PRECISION, MONEY_SCALE, money
from tallystar.operators.joins import invoices_with_customer, lookup, tracks_with_artist
from tallystar.schemas import USER_EVENTS
from tallystar.session import stored

DEFAULT_TRIAL_THRESHOLD = 5.0
PURCHASE = "purchase"
PRICE_FRAGMENT = "unitprice"
# Rows up to which the ids of the catalog are sent whole to every executor.
BROADCAST_TRACKS = 2_000_000

SOURCES = ("invoice_line", "invoice", "store_customer", "track", "album", "artist")


class MissingSourceError(FileNotFoundError):
    """A source table needed by the curated build is absent."""


def resolve_column(df: DataFrame, fragment: str) -> str:
    """The first column whose lower-cased name contains ``fragment``."""
    for c in df.columns:
        if fragment in c.lower():
            return c
    raise KeyError(f"no column containing {fragment!r} among {df.columns}")


def parse_invoice_dates(invoice: DataFrame) -> DataFrame:
    """Invoice date text parsed to a zone-free timestamp, plus the curated
    layer's normalised date-time and date texts."""
    ts = parse_datetime_text(F.col("InvoiceDate"))
    return invoice.select(
        "InvoiceId",
        "InvoiceDate",
        ts.alias("invoice_ts"),
        format_timestamp_text(ts).alias("invoice_date_text"),
        format_date_text(ts).alias("event_date_text"),
    )


def invoice_session_ids(invoice: DataFrame) -> DataFrame:
    """``<invoice>-<customer>`` label of each invoice; null without a customer."""
    return invoice.select(
        "InvoiceId", "CustomerId", composite_key(F.col("InvoiceId"), F.col("CustomerId")).alias("session_id")
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """Each line's quantity (1 when missing) times its charged price."""
    quantity = with_default(F.col("Quantity"), 1).cast("bigint")
    return lines.select(
        "InvoiceLineId",
        quantity.alias("quantity"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        line_amount(quantity, F.col("UnitPrice")).alias("total_amount"),
    )


def _checked(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    missing = [name for name in SOURCES if name not in sources]
    if missing:
        raise MissingSourceError(f"source tables missing: {missing}")
    return sources


def _buyers(sources: dict[str, DataFrame]) -> DataFrame:
    """The invoices with their customer. Their date text is parsed here, once for
    all lines of an invoice."""
    buyers = invoices_with_customer(sources["invoice"], sources["store_customer"])
    return buyers.withColumn("InvoiceDate", parse_datetime_text(F.col("InvoiceDate")))


def _catalog(sources: dict[str, DataFrame]) -> DataFrame:
    return tracks_with_artist(sources["track"], sources["album"], sources["artist"])


def joined_events(
    sources: dict[str, DataFrame], buyers: DataFrame | None = None, broadcast_catalog: bool = False
) -> DataFrame:
    """The curated rows before the trial flag: every line with its invoice,
    customer and catalog columns. ``buyers`` are the invoices with their customer,
    if the caller has them; columns that they have besides come last. With
    ``broadcast_catalog`` the lines meet their invoice first and then the catalog,
    without being shuffled again."""
    lines = _checked(sources)["invoice_line"]
    price = resolve_column(lines, PRICE_FRAGMENT)
    buyers = _buyers(sources) if buyers is None else buyers
    own = {"CustomerId": "__customer", "InvoiceDate": "__invoice_ts", "Country": "country", "City": "city"}
    more = [c for c in buyers.columns if c not in (*own, "InvoiceId")]
    joined = lines.select("InvoiceLineId", "InvoiceId", "TrackId", F.col(price).alias("__line_price"), "Quantity")
    tracks = F.broadcast(_catalog(sources)) if broadcast_catalog else _catalog(sources)
    lookups = [
        (tracks, "TrackId", {"AlbumId": "album_id", "ArtistId": "artist_id"}),
        (buyers, "InvoiceId", own | {c: c for c in more}),
    ]
    for table, key, columns in reversed(lookups) if broadcast_catalog else lookups:
        joined = lookup(joined, table, key, key, columns)
    quantity = with_default(F.col("Quantity"), 1).cast("bigint")
    moment = format_timestamp_text(F.col("__invoice_ts"))
    return joined.select(
        F.col("InvoiceLineId").cast("bigint").alias("event_id"),
        F.col("__customer").cast("bigint").alias("user_id"),
        F.lit(PURCHASE).alias("event_type"),
        F.col("TrackId").cast("bigint").alias("track_id"),
        F.col("album_id").cast("bigint"),
        F.col("artist_id").cast("bigint"),
        F.col("__line_price").cast("double").alias("unit_price"),
        quantity.alias("quantity"),
        line_amount(quantity, F.col("__line_price")).alias("total_amount"),
        F.col("InvoiceId").cast("bigint").alias("invoice_id"),
        moment.alias("invoice_date"),
        F.substring(moment, 1, 10).alias("event_date"),
        F.col("country"),
        F.col("city"),
        composite_key(F.col("InvoiceId"), F.col("__customer")).alias("session_id"),
        *more,
    )


def lifetime_spend_by_user(events: DataFrame) -> DataFrame:
    """``(user_id, lifetime_spend)`` over curated rows: the exact sum of the
    user's non-null amounts, 0 if all are null; the null user gets null."""
    total = F.coalesce(F.sum(money(F.col("total_amount"))), F.lit(0).cast(f"decimal({MONEY_PRECISION},{MONEY_SCALE})"))
    return events.groupBy("user_id").agg(
        F.when(F.col("user_id").isNotNull(), total.cast("double")).alias("lifetime_spend")
    )


def _stored_spend(events: DataFrame) -> DataFrame:
    """Spend per known user, written and read back: a join with a stored table
    can be split where one user has many events, one with an aggregate cannot."""
    return stored(lifetime_spend_by_user(events).where(F.col("user_id").isNotNull()), "user-spend")


def _trial(user: Column, spend: Column, threshold: float) -> Column:
    return threshold_flag(user, spend, threshold)


def _spend_by_customer(sources: dict[str, DataFrame], keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``lifetime_spend_by_user`` of the joined rows for known users, without
    joining them: lines are summed per invoice, then invoices per user.

    A line counts as often as the joined rows repeat it: once for each catalog
    row of its track and each row of its invoice and customer."""
    lines = sources["invoice_line"]
    repeated = _catalog(sources).groupBy("TrackId").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    quantity = with_default(F.col("Quantity"), 1).cast("bigint")
    amount = money(line_amount(quantity, F.col(resolve_column(lines, PRICE_FRAGMENT))))
    sold = lookup(
        lines.select("InvoiceId", "TrackId", amount.alias("amount")),
        keep(repeated, "repeated-tracks"),
        "TrackId",
        "TrackId",
        {"copies": "copies"},
    )
    counted = F.when(F.col("copies").isNull(), F.col("amount")).otherwise(F.col("amount") * F.col("copies"))
    invoices = sold.groupBy("InvoiceId").agg(F.sum(counted).alias("spend"))
    users = _buyers(sources).select("InvoiceId", F.col("CustomerId").cast("bigint").alias("user_id")).join(invoices, "InvoiceId")
    spend = users.where("user_id is not null").groupBy("user_id").agg(F.sum("spend").cast("double").alias("lifetime_spend"))
    return keep(spend, "user-spend")


def user_events(
    sources: dict[str, DataFrame], trial_threshold: float = DEFAULT_TRIAL_THRESHOLD, materialize: bool = True
) -> DataFrame:
    """The sixteen-column curated table from the six source tables.

    With ``materialize`` the spend per user and the tracks that the catalog
    repeats are written to new folders below ``spark.checkpoint.dir`` (shared by
    all executors). Their sizes are then known when the large joins are planned,
    and a user with many invoices can be split. The catalog is counted too: up to
    ``BROADCAST_TRACKS`` rows are sent to the lines, which needn't be shuffled to find
    their tracks. Without it Spark plans everything from the sources."""
    spend = _spend_by_customer(_checked(sources), stored if materialize else lambda df, _: df)
    user = F.col("CustomerId").cast("bigint")
    flag = _trial(user, F.col("lifetime_spend"), trial_threshold).alias("is_trial_user")
    buyers = _buyers(sources)
    flagged = buyers.join(spend, user == F.col("user_id"), "left").select(*buyers.columns, flag)
    small = materialize and _catalog(sources).count() <= BROADCAST_TRACKS
    events = joined_events(sources, flagged, broadcast_catalog=small)
    events = events.withColumn("is_trial_user", F.coalesce("is_trial_user", F.lit(False)))
    return events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in USER_EVENTS.fields])


def customer_lifetime_spend(events: DataFrame) -> DataFrame:
    """Every curated row with its user's whole-history spend repeated on it."""
    events = stored(events.select("event_id", "user_id", "total_amount"), "event-amounts")
    return events.join(_stored_spend(events), "user_id", "left").select(
        "event_id", "user_id", "total_amount", "lifetime_spend"
    )


def trial_user_flags(events: DataFrame, trial_threshold: float = DEFAULT_TRIAL_THRESHOLD) -> DataFrame:
    """One row per user (and one for the null user): lifetime spend and flag."""
    return lifetime_spend_by_user(events).select(
        "user_id", "lifetime_spend", _trial(F.col("user_id"), F.col("lifetime_spend"), trial_threshold).alias("is_trial_user")
    )
