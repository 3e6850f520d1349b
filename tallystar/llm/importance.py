"""Drawing documents so that their words are spread as in a target corpus.

Words and word runs fall into hashed buckets. A document weighs as much as its
buckets are commoner in the target than in the corpus; documents are drawn by
weight with a little noise, so that the drawn ones vary.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep
from tallystar.llm.shared import for_texts, share

# Bytes of a span whose places have tables; longer spans are folded in blocks of this size.
BLOCK = 256
# Bytes hashed at a time, whatever the length of a text.
BYTES_TOGETHER = 1_000_000

# Digits, letters and all bytes of characters beyond ASCII belong to words.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def place_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds to a CRC-32 by its distance from the end, and the
    CRC-32 of as many zero bytes as a span has.

    The checksum is linear: that of a span is the exclusive or of both."""
    table = np.zeros((BLOCK, 256), np.uint32)
    zero = zlib.crc32(b"\0")
    table[0] = [zlib.crc32(bytes([b])) ^ zero for b in range(256)]
    for place in range(1, BLOCK):
        table[place] = table[0][table[place - 1] & 0xFF] ^ (table[place - 1] >> 8)
    return table, np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def hashing(self) -> Hashing:
        return Hashing(self, *place_tables())


@dataclass
class Hashing:
    """Finds the buckets of the features of texts."""

    features: Features
    table: np.ndarray
    zeros: np.ndarray

    def checksums(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """CRC-32 of spans of ``data``, none of them empty."""
        whole_blocks = (sizes - 1) // BLOCK
        heads = sizes - whole_blocks * BLOCK
        found = np.empty(len(sizes), np.uint32)
        ends = np.cumsum(heads)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, BYTES_TOGETHER)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(sizes)]):
            if a == b:
                continue
            size = heads[a:b]
            first = np.cumsum(size) - size
            along = np.arange(int(size.sum())) - np.repeat(first, size)
            parts = self.table[np.repeat(size, size) - 1 - along, data[np.repeat(starts[a:b], size) + along]]
            found[a:b] = np.bitwise_xor.reduceat(parts, first) ^ self.zeros[size]
        # What a long span has beyond its head: whole blocks, into whose first
        # four bytes the checksum so far goes.
        places = np.arange(BLOCK)
        for span in np.flatnonzero(whole_blocks).tolist():
            begin = int(starts[span] + heads[span])
            register = int(found[span]) ^ 0xFFFFFFFF
            for at in range(begin, begin + int(whole_blocks[span]) * BLOCK, BLOCK):
                block = data[at : at + BLOCK].copy()
                block[:4] ^= np.frombuffer(register.to_bytes(4, "little"), np.uint8)
                register = int(np.bitwise_xor.reduce(self.table[BLOCK - 1 - places, block]))
            found[span] = register ^ 0xFFFFFFFF
        return found

    def buckets(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words in a text, and the bucket of each feature."""
        data = LOWERED[np.frombuffer((text or "").encode(), np.uint8)]
        inside = IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        words = len(starts)
        if not words:
            return 0, np.empty(0, np.uint32)
        if self.features.longest > 1:
            # Words with one space after each, so that a run of words is a span.
            sizes = ends - starts
            inside[ends[ends < len(inside)]] = True
            data = np.append(np.where(IN_WORD[data], data, ord(" "))[inside], np.uint8(ord(" ")))
            ends = np.cumsum(sizes + 1) - 1
            starts = ends - sizes
        found = [
            self.checksums(data, starts[: words - more], ends[more:] - starts[: words - more])
            for more in range(min(self.features.longest, words))
        ]
        return words, np.concatenate(found) % self.features.buckets


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket.

    Each task adds up its own texts first; one number for each bucket comes back."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = features.hashing()
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(hashing.buckets(text.as_py())[1], minlength=features.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    whole = np.zeros(features.buckets, np.int64)
    for bucket, n in counts.collect():
        whole[bucket] = n
    return whole


def bucket_gains(docs: DataFrame, target: DataFrame, features: Features) -> np.ndarray:
    """How much commoner each bucket is in ``target`` (text) than in ``docs``
    (text): 1000 times the logarithm of the quotient, rounded down."""
    own, wanted = bucket_counts(docs, features).tolist(), bucket_counts(target, features).tolist()
    all_own, all_wanted = float(sum(own) + features.buckets), float(sum(wanted) + features.buckets)
    quotients = ((t + 1) * all_own / ((s + 1) * all_wanted) for s, t in zip(own, wanted))
    return np.array([math.floor(1000 * math.log(q)) for q in quotients], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """doc_id, words, n_features and weight, the mean gain of a document's
    features rounded down, for every row of ``docs`` (doc_id, text). A text
    without words, or null, has weight 0."""
    shared = share(docs, gains)

    def begin() -> Callable[[list[str | None]], list[dict]]:
        hashing, gain = features.hashing(), shared()

        def weighed(text: str | None) -> dict:
            words, buckets = hashing.buckets(text)
            weight = int(gain[buckets].sum()) // len(buckets) if words else 0
            return {"words": words, "n_features": len(buckets), "weight": weight}

        return lambda texts: list(map(weighed, texts))

    names = ("words", "n_features", "weight")
    kind = pa.struct([(name, pa.int64()) for name in names])
    found = for_texts(F.col("text"), begin, ", ".join(f"{name} long" for name in names), kind)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def noise(seed: int) -> Column:
    """Noise by seed and doc_id, spread so that adding it to 1000 times the
    logarithms of odds and taking the greatest draws by those odds."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def draw(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, whole numbers) with rank: 1, 2, 3 and so on by
    falling score, ties by doc_id, for ``percent`` of the eligible rows; null for
    all others.

    Scores are whole thousandths of logarithms, so there are boundedly many,
    and one count for each places a row. Only rows that may be drawn are
    shuffled, and noise spreads them over the scores. Equal rows are counted
    before they are ranked."""
    names = scored.columns
    scored = keep(scored.withColumn("eligible", eligible), "scored")
    sizes = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    levels = sizes.select(
        F.col("score").alias("level"),
        (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    ).where("above < drawn")
    placed = scored.join(F.broadcast(levels), F.col("eligible") & (F.col("score") == F.col("level")), "left")
    ties = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), *[n for n in names if n not in ("doc_id", "score")])
    before = F.sum("copies").over(ties.rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies")
    ranked = (
        placed.where("above is not null")
        .groupBy(*names, "above", "drawn")
        .agg(F.count("*").alias("copies"))
        .withColumn("before", F.col("above") + before)
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .withColumn("rank", F.col("before") + F.col("copy"))
    )
    chosen = F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))
    others = placed.where("above is null").select(*names, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*names, chosen.alias("rank")).unionByName(others)


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, features: Features = Features(), least_words: int = 20
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those
    likest to ``target`` first.

    Returns doc_id, n_features, weight, score and rank (null if not drawn) of every
    row of ``docs`` (doc_id, text). Repeated rows are drawn each for itself;
    other columns are ignored; an empty table gives no rows, and an empty target
    favours rare words."""
    docs, target = docs.select("doc_id", "text"), target.select("text")
    weighed = weigh(docs, bucket_gains(docs, target, features), features)
    scored = weighed.withColumn("score", F.col("weight") + noise(seed))
    return draw(scored, F.col("words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")
