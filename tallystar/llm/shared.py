"""Python work on texts inside tasks, and the objects that every task of a job reads."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")

# Texts that one Python worker holds as Python strings at a time.
TEXTS_TOGETHER = 500


def share(df: DataFrame, value: T) -> Callable[[], T]:
    """Send ``value``, whose size its maker bounds, to the executors once.

    Returns the function by which tasks get it. Each Python worker restores it
    at the first call and keeps it, with all it has remembered, for later tasks."""
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))

    def get() -> T:
        if not hasattr(sent, "restored"):
            sent.restored = pickle.loads(sent.value)
        return sent.restored

    return get


def for_texts(text: Column, begin: Callable[[], Callable[[list[str | None]], Sequence]], kind: str, arrow: pa.DataType) -> Column:
    """One value for each text, made a few hundred texts at a time.

    A task calls ``begin`` once and applies the function it returns to lists of
    texts. The values have the SQL type ``kind``, which is ``arrow`` in Arrow."""

    @F.arrow_udf(kind)
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = begin()
        for texts in batches:
            starts = range(0, len(texts), TEXTS_TOGETHER)
            parts = [pa.array(function(texts.slice(i, TEXTS_TOGETHER).to_pylist()), arrow) for i in starts]
            yield pa.concat_arrays(parts or [pa.array([], arrow)])

    # Spark would compute the value of a deterministic function again for each filter on it.
    return applied.asNondeterministic()(text)
