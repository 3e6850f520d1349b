"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.components import connected_components
from tallystar.llm.scratch import keep, row_key
from tallystar.llm.shared import for_texts

HASH_SEED = 42
# Shingles hashed at a time, so that a very long text takes bounded memory.
CHUNK = 50_000


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Each run of ``shingle_words`` words, repeats included, is
    hashed; a text of fewer words counts as one shingle. A bit is set if more
    than half of the hashes have it. No words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of each text as a 64-bit integer column."""

    return for_texts(text, lambda: lambda texts: [simhash(t, shingle_words) for t in texts], "long", pa.int64())


def _ball(bits: Column, radius: int) -> Column:
    """All values at most ``radius`` bits from ``bits``, itself included."""
    masks = [sum(1 << i for i in flipped) for r in range(radius + 1) for flipped in combinations(range(64), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.explode(F.transform(F.array(*map(F.lit, signed)), lambda mask: bits.bitwiseXOR(mask)))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints in
    column ``bits`` at most ``max_bits`` (even) bits apart, directly or by way
    of a third.

    Each fingerprint emits all variants within half the distance; two
    fingerprints are close exactly if they share a variant. The holders of one
    variant are therefore all close to each other, and linking each to the
    smallest of them loses no connection. A variant has as many holders as a
    ball has values, at most, however many documents are alike."""
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even, so that two equal halves meet")
    holders = fingerprints.select("bits", _ball(F.col("bits"), max_bits // 2).alias("variant"))
    smallest = F.min("bits").over(Window.partitionBy("variant"))
    return (
        holders.select("bits", smallest.alias("first"))
        .where("first < bits")
        .distinct()
        .where(F.bit_count(F.col("first").bitwiseXOR(F.col("bits"))) <= max_bits)
        .select(F.col("first").alias("a"), F.col("bits").alias("b"))
    )


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The documents (doc_id, text_key, bits), and for each distinct fingerprint
    in ``bits`` the first document of its group: the one of the smallest doc_id."""
    hashed = keep(
        docs.select("doc_id", row_key().alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("bits")),
        "fingerprints",
    )
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct = keep(hashed.groupBy("bits").agg(F.min(first).alias("first")), "distinct-fingerprints")
    members = keep(
        connected_components(linked_fingerprints(distinct, max_bits)).join(
            distinct.withColumnRenamed("bits", "node"), "node"
        ),
        "group-members",
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = members.join(smallest, "component").select(F.col("node").alias("bits"), "group_first")
    groups = distinct.join(linked, "bits", "left").select("bits", F.coalesce("group_first", "first").alias("first"))
    return hashed, keep(groups, "fingerprint-groups")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, fingerprint (16 hex digits), component_id (the
    smallest doc_id of the group). A null or empty text has fingerprint zero
    and is grouped like any other; repeated rows stay repeated; a row without
    doc_id joins its group but never names it. An empty table gives no rows.

    Exact copies and documents with equal fingerprints meet in one row before
    any variant is made, so a large group of copies costs no more than one
    document."""
    hashed, groups = _groups(docs, shingle_words, max_bits)
    return hashed.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: a row of the
    smallest doc_id. Columns stay as they are."""
    _, groups = _groups(docs, shingle_words, max_bits)
    firsts = groups.select("first.text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("text_key"))
    return rows.join(firsts, "text_key").groupBy("text_key").agg(F.any_value("row").alias("row")).select("row.*")
