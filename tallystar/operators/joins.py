"""Left lookups of invoice lines against the store's normalised tables.

Every lookup is a left equi-join: a line is never lost, a line whose key finds
nothing keeps nulls, a null key matches nothing, and a key present twice on the
lookup side repeats the line. Non-key columns that both sides carry (compared
ignoring case, as Spark resolves names) are renamed on the lookup side with a
suffix, so the line's own columns always win; in particular the price charged
on the line is never replaced by the track's list price.

No join is hinted. Lookup tables grow with the store (customers with sales,
tracks with the catalog), so the physical strategy is left to adaptive query
execution, which broadcasts a side only after measuring it below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed keys (such
as one best-selling track or one large account) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, columns: dict[str, str]) -> DataFrame:
    """Left-join ``right`` on ``left[left_key] == right[right_key]`` and bring
    ``columns`` (right name -> output name). Only the needed right columns are
    read, so the scan of the lookup table is pruned to them."""
    picked = right.select(F.col(right_key).alias("__lookup_key"), *[F.col(c).alias(a) for c, a in columns.items()])
    return left.join(picked, F.col(left_key) == F.col("__lookup_key"), "left").drop("__lookup_key")


def lines_with_invoice(lines: DataFrame, invoice: DataFrame) -> DataFrame:
    """Each line with its invoice's customer id and raw date text."""
    out = lookup(lines, invoice, "InvoiceId", "InvoiceId", {"CustomerId": "CustomerId", "InvoiceDate": "InvoiceDate"})
    return out.select("InvoiceLineId", "InvoiceId", "TrackId", "CustomerId", "InvoiceDate")


def invoices_with_customer(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Each invoice with its customer's country and city (left join)."""
    return lookup(
        invoice.select("InvoiceId", "CustomerId", "InvoiceDate"),
        customer,
        "CustomerId",
        "CustomerId",
        {"Country": "Country", "City": "City"},
    )


def lines_with_customer(lines: DataFrame, invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Each line with the country and city of its invoice's customer.

    The invoice is joined to its customer first, so the large line table is
    shuffled once, on the invoice id, instead of once per lookup; left joins
    chained on the lookup side give the same rows."""
    buyer = invoices_with_customer(invoice, customer)
    out = lookup(lines, buyer, "InvoiceId", "InvoiceId", {"CustomerId": "CustomerId", "Country": "Country", "City": "City"})
    return out.select("InvoiceLineId", "InvoiceId", "CustomerId", "Country", "City")


def lines_with_track(lines: DataFrame, track: DataFrame) -> DataFrame:
    """Each line with its track's album and list price beside the charged price."""
    out = lookup(lines, track, "TrackId", "TrackId", {"AlbumId": "AlbumId", "UnitPrice": "track_unit_price"})
    return out.select(
        "InvoiceLineId", "TrackId", "AlbumId", F.col("UnitPrice").alias("line_unit_price"), "track_unit_price"
    )


def tracks_with_album(track: DataFrame, album: DataFrame) -> DataFrame:
    """Each track with its album's artist id (left join)."""
    return lookup(track.select("TrackId", "AlbumId"), album, "AlbumId", "AlbumId", {"ArtistId": "ArtistId"})


def tracks_with_artist(track: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """The catalog chain track -> album -> artist, with the artist's name; a
    repeated artist id repeats the track."""
    return lookup(tracks_with_album(track, album), artist, "ArtistId", "ArtistId", {"Name": "artist_name"})


def lines_with_album(lines: DataFrame, track: DataFrame, album: DataFrame) -> DataFrame:
    """Each line's album and artist through the track and album tables."""
    chain = tracks_with_album(track, album)
    out = lookup(lines, chain, "TrackId", "TrackId", {"AlbumId": "AlbumId", "ArtistId": "ArtistId"})
    return out.select("InvoiceLineId", "TrackId", "AlbumId", "ArtistId")


def lines_with_artist(lines: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Each line joined through track and album to the artist table; an
    artist id listed twice gives two rows per line."""
    chain = tracks_with_artist(track, album, artist)
    out = lookup(lines, chain, "TrackId", "TrackId", {"ArtistId": "ArtistId", "artist_name": "artist_name"})
    return out.select("InvoiceLineId", "ArtistId", "artist_name")
