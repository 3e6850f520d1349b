"""Data-quality reports over the operational tables.

Each report finds one kind of problem the curated build has to tolerate:
orphan keys, repeated rows, unreadable dates, odd quantities, broken catalog
links and inconsistent spellings. Lookups are semi or anti joins on the key,
so no report multiplies rows, and every grouped count is combined map-side.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import parse_datetime_text
from tallystar.session import stored


def _present(df: DataFrame, key: str, flag: str) -> DataFrame:
    """``(key, flag=True)`` once per key of ``df``; joining it on the left
    marks matched rows without repeating them. The keys are written and read
    back, because Spark can split a key with many rows in a join with a stored
    table but not in one with an aggregate."""
    keys = df.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return stored(keys, "known-keys").withColumn(flag, F.lit(True))


def orphan_lines(lines: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Lines whose invoice or track does not exist, saying which."""
    out = (
        lines.select("InvoiceLineId", "InvoiceId", "TrackId")
        .join(_present(invoice, "InvoiceId", "__has_invoice"), "InvoiceId", "left")
        .join(_present(track, "TrackId", "__has_track"), "TrackId", "left")
        .select(
            "InvoiceLineId",
            "InvoiceId",
            "TrackId",
            F.col("__has_invoice").isNull().alias("missing_invoice"),
            F.col("__has_track").isNull().alias("missing_track"),
        )
    )
    return out.where(F.col("missing_invoice") | F.col("missing_track"))


def duplicate_lines(lines: DataFrame, key: str = "InvoiceLineId") -> DataFrame:
    """Keys held by two or more rows: how many, and whether all copies are
    equal in every column (nulls equal to nulls). Copies are equal in a column
    if its least and greatest value are the same and all or none are null, so
    one grouped pass is enough and never holds a key's copies together."""
    copies = F.count(F.lit(1))
    same = [
        F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), copies) for c in lines.columns if c != key
    ]
    per_key = lines.groupBy(key).agg(copies.alias("copies"), reduce(and_, same, F.lit(True)).alias("identical"))
    return per_key.where(F.col("copies") > 1)


def unparseable_dates(invoice: DataFrame) -> DataFrame:
    """Invoices whose date text is present but cannot be read."""
    return invoice.where(
        F.col("InvoiceDate").isNotNull() & parse_datetime_text(F.col("InvoiceDate")).isNull()
    ).select("InvoiceId", "InvoiceDate")


def quantity_anomalies(lines: DataFrame) -> DataFrame:
    """Lines with a missing, zero or negative quantity, and which."""
    q = F.col("Quantity")
    reason = F.when(q.isNull(), "missing").when(q == 0, "zero").when(q < 0, "negative")
    return lines.select("InvoiceLineId", "Quantity", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_link_gaps(track: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Broken or ambiguous links along track -> album -> artist."""

    def gaps(child: DataFrame, table: str, child_key: str, link: str, parent: DataFrame, parent_key: str, what: str) -> DataFrame:
        known = parent.select(F.col(parent_key).alias(link)).where(F.col(link).isNotNull()).distinct()
        null_link = child.where(F.col(link).isNull()).select(F.col(child_key).alias("id"), F.lit(f"null_{what}").alias("problem"))
        unknown = (
            child.where(F.col(link).isNotNull())
            .join(known, link, "left_anti")
            .select(F.col(child_key).alias("id"), F.lit(f"unknown_{what}").alias("problem"))
        )
        return null_link.unionByName(unknown).select(F.lit(table).alias("table_name"), "id", "problem")

    repeated = (
        artist.groupBy("ArtistId")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("artist").alias("table_name"), F.col("ArtistId").alias("id"), F.lit("duplicate_artist").alias("problem"))
    )
    out = (
        gaps(track, "track", "TrackId", "AlbumId", album, "AlbumId", "album")
        .unionByName(gaps(album, "album", "AlbumId", "ArtistId", artist, "ArtistId", "artist"))
        .unionByName(repeated)
    )
    return out.select("table_name", F.col("id").cast("bigint"), "problem").distinct()


def country_spelling_variants(customer: DataFrame) -> DataFrame:
    """Raw country values that collide once white space of any kind is trimmed
    and case is folded, with the number of customers spelling each one that way.
    Upper case comes first, as only it makes "ß" and "ss" the same. Trimming
    stands between the two, because Spark drops an ``upper`` right inside a ``lower``."""
    trimmed = F.regexp_replace(F.upper("variant"), r"(?U)^\s+|\s+$", "")
    raw = (
        customer.where(F.col("Country").isNotNull())
        .groupBy(F.col("Country").alias("variant"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("normalized", F.lower(trimmed))
    )
    shared = raw.groupBy("normalized").agg(F.count(F.lit(1)).alias("__spellings")).where(F.col("__spellings") > 1)
    return raw.join(shared, "normalized", "left_semi").select("normalized", "variant", "customers")


def track_price_deviation(lines: DataFrame, track: DataFrame) -> DataFrame:
    """Lines charged a price other than the track's list price, to the cent."""
    listed = track.select("TrackId", F.col("UnitPrice").alias("list_price"))
    return (
        lines.where(F.col("UnitPrice").isNotNull())
        .select("InvoiceLineId", "TrackId", F.col("UnitPrice").alias("line_price"))
        .join(listed, "TrackId")
        .where(F.round("line_price", 2) != F.round("list_price", 2))
        .select("InvoiceLineId", "TrackId", "line_price", "list_price")
    )


def customers_without_purchases(customer: DataFrame, invoice: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers with no invoice that has at least one line."""
    bought = invoice.select("InvoiceId", "CustomerId").join(lines.select("InvoiceId"), "InvoiceId", "left_semi")
    return customer.join(bought.select("CustomerId").distinct(), "CustomerId", "left_anti").select("CustomerId", "Country", "City")


def tracks_never_sold(track: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog tracks that appear on no invoice line."""
    return track.join(lines.select("TrackId").distinct(), "TrackId", "left_anti").select("TrackId", "AlbumId", "Name")
