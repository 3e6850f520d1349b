"""Allow and block rules for web addresses, matched by a sorted sweep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Pages of one host domain swept in one window partition, about.
SWEPT_TOGETHER = 50_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address: the host follows the
    first ``://`` and ends before ``/``, ``?`` or ``#``; the path ends before
    ``?`` or ``#``. A null, or an address without ``://``, has neither: both
    are empty."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), path


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each row of ``pages`` (page_id, url) by the longest rule that fits.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the address's path starts with the rule's path; the longest
    rule (host and path together) wins, then the longer host. Of rules with
    equal host and path the one with the greatest verdict text holds (``block``
    over ``allow``). Rules with a null or empty host or a null verdict are
    ignored; a null path is empty.

    Returns page_id, host, path, rule (host and path, or null) and verdict (the
    rule's, else ``default``), one row per row of ``pages``, repeated rows
    included; other columns are ignored. A null url has an empty host and path,
    and an empty table gives no rows.

    Each page has one key per domain its host belongs to, and each rule one
    interval in the sorted keys of its domain: those that start with its path.
    Intervals of one domain are nested or apart, so a sweep over keys and
    interval ends in sorted order needs only a stack of the open rules. The
    depth of the stack is a running sum, and its top is the latest rule opened
    at the current depth. Domains with many pages are dealt over several
    sweeps, each of which gets the domain's rules."""
    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = keep(
        rules.where("host <> '' and verdict is not null")
        .select(
            F.translate("host", ASCII_UPPER, ASCII_UPPER.lower()).alias("domain"),
            F.coalesce("path", F.lit("")).alias("start"),
            "verdict",
        )
        .groupBy("domain", "start")
        .agg(F.max("verdict").alias("verdict"))
        .select("*", _reversed_host(F.split("domain", r"\.")).alias("key")),
        "url-rules",
    )
    longest = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0

    # One key per enclosing domain, from the top-level domain down to the host.
    labels = F.reverse(F.split("host", r"\."))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest)))
    keys = (
        addresses.where(F.lit(longest > 0) & (F.col("host") != ""))
        .select("page_id", "host", "path", labels.alias("labels"), F.explode(depths).alias("depth"))
        .select("page_id", "host", "path", F.array_join(F.slice("labels", F.lit(1), F.col("depth")), ".").alias("key"))
    )
    ruled = rules.select("key").distinct()
    sweeps = keep(
        keys.join(ruled, "key")
        .groupBy("key")
        .agg(F.count("*").alias("pages"))
        .select("key", F.ceil(F.col("pages") / SWEPT_TOGETHER).cast("int").alias("sweeps")),
        "url-sweeps",
    )

    place = F.encode("start", "utf-8")
    rule = F.struct(F.length(F.concat("domain", "start")).alias("length"), F.length("domain").alias("host_length"), F.concat("domain", "start").alias("rule"), "verdict")
    dealt = rules.join(sweeps, "key").withColumn("sweep", F.explode(F.sequence(F.lit(1), F.col("sweeps"))))
    nothing = F.lit(None)
    page = [nothing.cast(pages.schema["page_id"].dataType).alias("page_id"), nothing.cast("string").alias("host"), nothing.cast("string").alias("path")]
    # Byte 0xFF is in no UTF-8 text: an interval ends after all that start with its path.
    opened = dealt.select("key", "sweep", place.alias("place"), F.lit(1).alias("step"), rule.alias("opened"), *page)
    closed = dealt.select("key", "sweep", F.concat(place, F.unhex(F.lit("FF"))).alias("place"), F.lit(-1).alias("step"), F.lit(None).cast(opened.schema["opened"].dataType).alias("opened"), *page)
    seen = keys.join(sweeps, "key").select(
        "key",
        (F.pmod(F.xxhash64("page_id", "path"), F.col("sweeps")) + 1).cast("int").alias("sweep"),
        F.encode("path", "utf-8").alias("place"),
        F.lit(0).alias("step"),
        F.lit(None).cast(opened.schema["opened"].dataType).alias("opened"),
        "page_id",
        "host",
        "path",
    )
    # At one place, a rule opens before the pages that it fits.
    order = Window.partitionBy("key", "sweep").orderBy("place", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    slot = Window.partitionBy("key", "sweep", "open").orderBy("place", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    fitting = (
        opened.unionByName(closed)
        .unionByName(seen)
        .withColumn("open", F.sum("step").over(order))
        .withColumn("top", F.last("opened", ignorenulls=True).over(slot))
        .where("step = 0 and open > 0")
        .groupBy("page_id", "host", "path")
        .agg(F.max("top").alias("best"))
    )
    a, b = addresses.alias("a"), fitting.alias("b")
    same = F.col("a.page_id").eqNullSafe(F.col("b.page_id")) & (F.col("a.host") == F.col("b.host")) & (F.col("a.path") == F.col("b.path"))
    return a.join(b, same, "left").select(
        "a.page_id", "a.host", "a.path", F.col("b.best.rule").alias("rule"), F.coalesce("b.best.verdict", F.lit(default)).alias("verdict")
    )
