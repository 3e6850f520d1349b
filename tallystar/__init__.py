"""tallystar: a Spark-native star-schema refresh for a music store's sales.

The package lands operational tables as dated Parquet snapshots (bronze),
denormalises invoice lines into a curated purchase-event table (silver), loads
that into a typed fact table while setting bad rows aside, derives user, date
and track dimensions (gold), and answers revenue and top-k questions over them.
"""

__version__ = "0.1.0"
