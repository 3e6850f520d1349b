"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.vector_grid import ROWS_TOGETHER, Measure, first_k, search_shards, usable

# Queries whose candidates are marked at once.
MARKED_TOGETHER = 128
# Coarse buckets in a shard. With more of them their boxes are tighter, and comparing queries with them takes longer.
BUCKETS_A_SHARD = 32


@dataclass(frozen=True)
class Hashing:
    """Random projections cut into cells.

    ``tables`` hash tables, each keyed by the cells of ``projections``
    projections; a cell is ``cell`` times the vectors' root mean square length
    wide, and ``probes`` buckets are visited per table. More tables or probes,
    or wider cells, find more neighbours and read more candidates."""

    tables: int = 10
    projections: int = 10
    cell: float = 2.2
    probes: int = 250
    seed: int = 7


def probe_order(projections: int, probes: int) -> np.ndarray:
    """Which neighbouring cells to visit, likeliest first.

    Each row is a set of steps across cell borders, numbered from the nearest
    border to the farthest. The chance that a near vector lies across a set of
    borders falls with the sum of their squared distances, whose expected
    values depend on the number only, so one order serves every query. The
    first set is empty: the query's own bucket."""
    count = 2 * projections
    rank = np.arange(1, count + 1)
    near = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    far = 1 - (count + 1 - rank) / (projections + 1) + near[::-1]
    cost = np.where(rank <= projections, near, far)
    sets = [()]
    waiting = [(cost[0], (0,))]
    while waiting and len(sets) < probes:
        total, steps = heapq.heappop(waiting)
        # A projection has two borders, of numbers that add up to count - 1;
        # a vector can lie across one of them only.
        if all(count - 1 - s not in steps for s in steps):
            sets.append(steps)
        last = steps[-1]
        if last + 1 < count:
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*steps[:-1], last + 1)))
            heapq.heappush(waiting, (total + cost[last + 1], (*steps, last + 1)))
    order = np.zeros((len(sets), count), np.int64)
    for i, steps in enumerate(sets):
        order[i, list(steps)] = 1
    return order


def _distance_to_boxes(queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The distance of each query to the nearest point of each box, less what rounding may add."""
    square = np.zeros((len(queries), len(least)))
    for q, low, high in zip(queries.T, least.T, most.T):
        square += np.maximum(np.maximum(low - q[:, None], q[:, None] - high), 0) ** 2
    return np.sqrt(square) * (1 - 1e-9)


def measure(k: int, hashing: Hashing, scale: float) -> Measure:
    """Euclidean distance among vectors whose root mean square length is ``scale``."""
    steps = probe_order(hashing.projections, hashing.probes)

    def buckets(vectors: np.ndarray, count: int) -> np.ndarray:
        # A projection has two or three cells in use. A single shard needs no buckets.
        projections = int(np.ceil(np.log2(count * BUCKETS_A_SHARD) / 1.5)) if count > 1 else 0
        random = np.random.default_rng(hashing.seed)
        directions = random.standard_normal((vectors.shape[1], projections)) / (hashing.cell * scale)
        cells = np.floor(vectors @ directions + random.random(projections)).astype(np.int64)
        return cells @ (1 << np.arange(projections, dtype=np.int64) * 2)

    def search(query_ids: np.ndarray, queries: np.ndarray, most_cost: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        random = np.random.default_rng(hashing.seed)
        tables = []
        for _ in range(hashing.tables):
            directions = random.standard_normal((rows.shape[1], hashing.projections)) / (hashing.cell * scale)
            shift = random.random(hashing.projections)
            factors = random.integers(1, 1 << 62, hashing.projections) | 1
            keys = np.floor(rows @ directions + shift).astype(np.int64) @ factors
            order = np.argsort(keys, kind="stable")
            tables.append((directions, shift, factors, keys[order], order))
        found = []
        for start in range(0, len(queries), MARKED_TOGETHER):
            asked = queries[start : start + MARKED_TOGETHER]
            candidate = np.zeros((len(asked), len(rows)), bool)
            for directions, shift, factors, keys, order in tables:
                at = asked @ directions + shift
                cell = np.floor(at)
                # Distances to the lower and the upper border of each projection.
                border = np.hstack([at - cell, cell + 1 - at])
                nearest = np.argsort(border, axis=1)
                crossed = np.take(np.concatenate([-factors, factors]), nearest)
                probes = (cell.astype(np.int64) @ factors)[:, None] + crossed @ steps.T
                edges = np.zeros((len(asked), len(rows) + 1), np.int32)
                of = np.repeat(np.arange(len(asked)), probes.shape[1])
                np.add.at(edges, (of, np.searchsorted(keys, probes.ravel())), 1)
                np.add.at(edges, (of, np.searchsorted(keys, probes.ravel(), side="right")), -1)
                candidate[:, order] |= np.cumsum(edges[:, :-1], axis=1) > 0
            for i, query in enumerate(asked):
                others = ids != query_ids[start + i]
                near = np.flatnonzero(candidate[i] & others)
                if len(near) < k and np.isinf(most_cost[start + i]):
                    near = np.flatnonzero(others)
                away = rows[near] - query
                distance = np.sqrt(np.einsum("ij,ij->i", away, away))
                within = distance <= most_cost[start + i]
                near, distance = near[within], distance[within]
                best = first_k(distance, ids[near], k)
                found.append((np.full(len(best), start + i), near[best], distance[best]))
        return tuple(map(np.concatenate, zip(*found)))

    return Measure(buckets, _distance_to_boxes, search, "double", highest_first=False)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, hashing: Hashing = Hashing(), rows_together: int = ROWS_TOGETHER
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have vec_id and vector (an array of numbers); other columns are
    ignored. Nearness is Euclidean distance in double precision; a row with the
    query's own vec_id is no candidate. Vectors that are null, empty, zero or
    hold null or non-finite components take no part; a vector meets only
    vectors of its length; a repeated row counts once.

    Similar rows are dealt to shards of about ``rows_together`` rows, and a query
    searches those that could hold one of its neighbours (see
    ``tallystar.llm.vector_grid``). There, rows are hashed into several tables. A
    query visits its own and the likeliest neighbouring buckets of each table; the
    distances of all rows found are computed exactly. A shard is searched whole
    only while a query has fewer than ``k`` answers.

    Returns query_id, rank (from 1), vec_id and score (the distance), ties to
    the smaller vec_id. Without rows or queries there are no rows."""
    part = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    rows = part(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    scale = float(rows.agg(F.sqrt(F.avg(square))).first()[0] or 1.0)
    return search_shards(part(queries), rows, measure(k, hashing, scale), k, rows_together)
