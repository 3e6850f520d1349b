"""A stated set of query vectors searched against a table, without the parts that can't better an answer.

Rows are dealt to shards by coarse buckets, so that similar vectors lie
together; a large bucket fills several shards. Of each bucket in a shard, the
least and the most value of every component are kept: its box. A query first
searches the shard whose boxes it suits best. The answers found there tell how
good further ones must be, and it goes on only to shards with a box that could
hold such a row. On vectors in clusters these are few; on vectors spread evenly
in many dimensions every shard may remain."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallystar.llm.scratch import keep

# Rows, queries and boxes that meet in one task.
ROWS_TOGETHER = 10_000
QUERIES_TOGETHER = 4_000
BOXES_TOGETHER = 4_000
# Queries compared with a task's boxes at once.
COMPARED_TOGETHER = 32


@dataclass(frozen=True)
class Measure:
    """What a search has to know about scores. A cost is a score of which less is better.

    ``buckets`` gives vectors (one a row) the numbers of their coarse buckets;
    it is told the number of shards. ``bounds`` takes queries and the least and
    most values of boxes; it returns the lowest cost that any vector in each box
    could have for each query. ``search`` takes the ids and vectors of some queries,
    the cost that an answer may have at most (infinite if all are welcome), and the
    ids and vectors of some rows. It returns for each hit the position of its query
    and of its row, and its score."""

    buckets: Callable[[np.ndarray, int], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    search: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]
    score_type: str
    highest_first: bool

    @property
    def cost(self) -> Column:
        return -F.col("score") if self.highest_first else F.col("score")


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty nor holds a null or
    non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths):
            yield batch.filter(pc.equal(lengths, length))


def _parts(rows: DataFrame, together: int) -> int:
    return -(-rows.count() // together) or 1


def _dealt(parts: int | Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def _every(parts: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (F.lit(parts) if isinstance(parts, int) else parts) - 1))


def into_shards(rows: DataFrame, measure: Measure, rows_together: int = ROWS_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """``rows`` (vec_id, vector) with the number of their shard, and the boxes
    of each shard (shard, least, most)."""
    shards = _parts(rows, rows_together)

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            yield batch.append_column("bucket", pa.array(measure.buckets(_matrix(batch["vector"]), shards), pa.int64()))

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            batch = batch.sort_by([("shard", "ascending"), ("bucket", "ascending")])
            shard, bucket = batch["shard"].to_numpy(), batch["bucket"].to_numpy()
            starts = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (bucket[1:] != bucket[:-1])))
            vectors = _matrix(batch["vector"]).astype(float)
            least, most = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
            yield pa.RecordBatch.from_arrays([pa.array(shard[starts]), _lists(least), _lists(most)], ["shard", "least", "most"])

    # The hash parts a large bucket, equal vectors included, and keeps repeated rows together.
    stored = keep(
        rows.mapInArrow(bucketed, StructType([*rows.schema.fields]).add("bucket", LongType()))
        .repartitionByRange(shards, F.size("vector"), "bucket", F.xxhash64("vec_id", "vector"))
        .withColumn("shard", F.spark_partition_id()),
        "vector-shards",
    )
    return stored, keep(stored.mapInArrow(boxes, "shard int, least array<double>, most array<double>"), "vector-boxes")


def _compared(queries: DataFrame, boxes: DataFrame, measure: Measure) -> DataFrame:
    """``queries`` (vec_id, vector, home, most_cost) with the shard that suits
    each best in ``best`` (cost, shard), and in ``shards`` all but its home
    that could hold a row of ``most_cost`` or less.

    A query has one row for each part of the boxes."""
    blocks, parts = _parts(queries, QUERIES_TOGETHER), _parts(boxes, BOXES_TOGETHER)
    cell = ["block", "part", "length"]
    left = queries.select("*", F.size("vector").alias("length"), _dealt(blocks).alias("block"), _every(parts).alias("part"))
    right = boxes.select("*", F.size("least").alias("length"), F.pmod(F.hash("shard"), F.lit(parts)).alias("part"), _every(blocks).alias("block"))
    best = pa.struct([("cost", pa.float64()), ("shard", pa.int32())])

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(held):
            asked = asked.slice(0, 0)
        held = held.sort_by("shard")
        shard = held["shard"].to_numpy()
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(held) else []
        first, reached = [], []
        for at in range(0, len(asked), COMPARED_TOGETHER):
            some = asked.slice(at, COMPARED_TOGETHER)
            bounds = measure.bounds(_matrix(some["vector"]).astype(float), _matrix(held["least"]), _matrix(held["most"]))
            bounds = np.minimum.reduceat(bounds, starts, axis=1)
            within = bounds <= some["most_cost"].to_numpy()[:, None]
            within &= shard[starts] != some["home"].to_numpy()[:, None]
            first += [{"cost": b.min(), "shard": shard[starts][b.argmin()]} for b in bounds]
            reached += [shard[starts][w] for w in within]
        columns = [asked["vec_id"], asked["vector"], asked["most_cost"], pa.array(first, best), pa.array(reached, pa.list_(pa.int32()))]
        return pa.table(columns, ["vec_id", "vector", "most_cost", "best", "shards"])

    kind = queries.schema["vector"].dataType.simpleString()
    schema = f"vec_id long, vector {kind}, most_cost double, best struct<cost: double, shard: int>, shards array<int>"
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, schema)


def _searched(asked: DataFrame, rows: DataFrame, measure: Measure) -> DataFrame:
    """The hits of each query of ``asked`` (vec_id, vector, most_cost, shard) in
    that shard of ``rows``: query_id, vec_id and score."""
    with_length = lambda df: df.withColumn("length", F.size("vector"))
    # A shard that many queries search meets them in blocks.
    blocks = with_length(asked).groupBy("shard", "length").agg(F.ceil(F.count("*") / QUERIES_TOGETHER).cast("int").alias("blocks"))
    cell = ["shard", "length", "block"]
    left = with_length(asked).join(blocks, cell[:2]).withColumn("block", _dealt(F.col("blocks"))).drop("blocks")
    right = with_length(rows).join(blocks, cell[:2]).withColumn("block", _every(F.col("blocks"))).drop("blocks")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if measure.score_type == "long" else pa.float64())])

    def hits(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(asked) or not len(stored):
            return schema.empty_table()
        query_ids, ids, held = asked["vec_id"].to_numpy(), stored["vec_id"].to_numpy(), _matrix(stored["vector"])
        if len(np.unique(ids)) < len(ids):
            # Repeated rows are dealt to one shard and would take each other's places.
            once = np.unique(np.column_stack([ids, held.view(np.int64)]), axis=0, return_index=True)[1]
            ids, held = ids[once], held[once]
        query, row, score = measure.search(query_ids, _matrix(asked["vector"]), asked["most_cost"].to_numpy(), ids, held)
        return pa.table([query_ids[query], ids[row], score], schema=schema)

    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(hits, f"query_id long, vec_id long, score {measure.score_type}")


def at_home(queries: DataFrame, boxes: DataFrame, measure: Measure) -> DataFrame:
    """Each distinct query with the shard in which the middle of a box suits it best."""
    middle = F.zip_with("least", "most", lambda a, b: (a + b) / 2)
    middles = boxes.select("shard", middle.alias("least"), middle.alias("most"))
    nowhere = queries.select("vec_id", "vector", F.lit(-1).alias("home"), F.lit(float("-inf")).alias("most_cost"))
    return (
        _compared(nowhere, middles, measure)
        .groupBy("vec_id", "vector")
        .agg(F.min("best").alias("best"))
        .select("vec_id", "vector", F.lit(float("inf")).alias("most_cost"), F.col("best.shard").alias("shard"))
    )


def further_shards(homes: DataFrame, found: DataFrame, boxes: DataFrame, measure: Measure, k: int) -> DataFrame:
    """The queries of ``homes`` with each other shard that could better the
    ``k`` answers ``found`` for them, or add to fewer."""
    worst = found.groupBy("query_id").agg(F.max(measure.cost).cast("double").alias("worst"), F.count("*").alias("n")).where(F.col("n") >= k)
    asked = homes.join(worst, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.col("shard").alias("home"), F.coalesce("worst", "most_cost").alias("most_cost")
    )
    reached = keep(_compared(asked, boxes, measure).drop("best"), "queries-further")
    return reached.select("vec_id", "vector", "most_cost", F.explode("shards").alias("shard"))


def search_shards(queries: DataFrame, rows: DataFrame, measure: Measure, k: int, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """The ``k`` best hits of each query: query_id, rank, vec_id and score.

    Both tables have vec_id and vector; only vectors of equal length meet."""
    stored, boxes = into_shards(rows, measure, rows_together)
    homes = keep(at_home(queries, boxes, measure), "queries-home")
    found = keep(ranked(_searched(homes, stored, measure), k, measure.cost), "hits-home")
    further = _searched(further_shards(homes, found, boxes, measure, k), stored, measure)
    return ranked(found.drop("rank").unionByName(further), k, measure.cost)


def ranked(hits: DataFrame, k: int, cost: Column) -> DataFrame:
    """The first ``k`` distinct hits of each query by ``cost``, ties to the
    smaller vec_id, numbered from 1 in ``rank``."""
    order = Window.partitionBy("query_id").orderBy(cost, "vec_id")
    once = Window.partitionBy("query_id", "vec_id").orderBy(cost)
    return (
        hits.withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def first_k(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id, in order."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))[:k]]
