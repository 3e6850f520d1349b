"""Exact top-k search by inner product, skipping blocks by their bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.vector_grid import ROWS_TOGETHER, Measure, first_k, search_shards, usable

# Rows whose largest and smallest weights bound the scores of their block.
BLOCK = 64
# Below this size, sums of whole numbers are exact in floating point.
EXACT = float(1 << 53)


def _heaviest_terms(vectors: np.ndarray, count: int) -> np.ndarray:
    """Buckets by the heaviest term and its sign."""
    heaviest = np.abs(vectors).argmax(axis=1)
    return heaviest * 2 + (vectors[np.arange(len(vectors)), heaviest] < 0)


def _lowest_costs(queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The negated sum over terms of the most that any row of each box could
    add, less what rounding may add."""
    highest = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    return -highest - 1e-12 * (np.abs(queries) @ np.maximum(np.abs(least), np.abs(most)).T)


def measure(k: int) -> Measure:
    """Inner products of whole numbers."""

    def search(query_ids: np.ndarray, queries: np.ndarray, most_cost: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        heaviest = np.abs(rows).argmax(axis=1)
        order = np.lexsort((ids, rows[np.arange(len(rows)), heaviest], heaviest))
        ids, rows = ids[order], rows[order]
        reach = np.abs(rows).max().astype(float) * np.abs(queries).sum(axis=1, dtype=float).max()
        lowest = np.full(len(queries), -np.inf)
        if reach < EXACT:
            queries, rows, lowest = queries.astype(float), rows.astype(float), -most_cost
        starts = np.arange(0, len(rows), BLOCK)
        most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
        bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
        within = np.arange(BLOCK)
        found = []
        for i, query in enumerate(queries):
            ranges = np.argsort(-bounds[i], kind="stable")
            best, scores = np.empty(0, np.int64), np.empty(0, rows.dtype)
            at, step = 0, 1
            while at < len(ranges) and bounds[i, ranges[at]] >= (lowest[i] if len(best) < k else max(lowest[i], scores[-1])):
                read = (starts[ranges[at : at + step], None] + within).ravel()
                read = read[read < len(rows)]
                read = read[ids[read] != query_ids[i]]
                best, scores = np.append(best, read), np.append(scores, rows[read] @ query)
                kept = first_k(-scores, ids[best], k)
                best, scores = best[kept], scores[kept]
                at, step = at + step, step * 2
            found.append((np.full(len(best), i), order[best], scores.astype(np.int64)))
        return tuple(map(np.concatenate, zip(*found)))

    return Measure(_heaviest_terms, _lowest_costs, search, "long", highest_first=True)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each
    row of ``queries``, exactly.

    Both have vec_id and vector, an array of whole numbers: the weights of the
    terms that the positions stand for. Other columns are ignored. A row with
    the query's own vec_id is no candidate. Vectors that are null, empty or
    hold a null or non-finite weight take no part; a vector meets only vectors of
    its length; a repeated row counts once. Scores must fit 64 bits.

    Rows are dealt to shards of about ``rows_together`` rows by their heaviest
    term, and a query searches those that could hold one of its answers (see
    ``tallystar.llm.vector_grid``). A shard's rows are ordered by their heaviest
    term and cut into ranges of ``BLOCK`` rows. A range's bound for a query is the
    sum over terms of the most that any of its rows could add. A query reads ranges
    from the highest bound down and stops once the next bound is below its k-th
    score; ranges that tie with it are read, since a tie goes to the smaller vec_id.

    Returns query_id, rank (from 1), vec_id and score. Without rows or queries there
    are no rows."""
    part = lambda df: df.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )

    return search_shards(part(queries), part(vectors), measure(k), k, rows_together)
