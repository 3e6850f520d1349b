"""Packing of tokenised documents into sequences of bounded length."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep
from tallystar.llm.shared import share
from tallystar.llm.token_counts import byte_letters
from tallystar.llm.token_streams import BYTE_LEVEL_PATTERN, Transducer

# The id that ends every document.
SEPARATOR = 0

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("room", pa.int64()),
    ]
)
SPARK_PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, room long"
)
# Pieces that one task packs in the rounds after the first.
PACKED_TOGETHER = 200_000
# Runs of white space this long are left to the encoder that reads a text in
# windows; the splitting pattern would fill the regex engine's stack with them.
LONG_SPACE = re.compile(r"\s{10000}")


def encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file (JSON), whose ids rank its merges."""
    spec = json.loads(definition)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"].items()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab if token not in special}
    return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of each item and the room left in each bin.

    Longer items go first, each into the fullest bin that still takes it. Bins
    are kept by room left; a bit mask of the rooms that occur finds the
    smallest sufficient one in one step."""
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    free: list[int] = []
    bins = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = waiting[room].pop()
            if not waiting[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = size, len(free)
            free.append(size)
        left = room - length
        free[chosen] = left
        bins[item] = chosen
        if left:
            waiting[left].append(chosen)
            rooms |= 1 << left
    return bins, np.array(free, np.int64)


def cut(ids: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Number, start, length and checksum of each piece of a document's ids;
    only the first piece may be shorter than ``size``."""
    start = 0
    for piece, end in enumerate(range(len(ids) % size or size, len(ids) + 1, size)):
        yield piece, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())
        start = end


def repacked(pieces: pa.Table, size: int, first_id: int) -> pa.Table:
    """Pack sequences (the pieces that share a sequence_id) whole into new ones."""
    pieces = pieces.take(np.lexsort((pieces["offset"].to_numpy(), pieces["sequence_id"].to_numpy())))
    lengths = pieces["length"].to_numpy()
    starts = np.flatnonzero(np.diff(pieces["sequence_id"].to_numpy(), prepend=-1))
    bins, room = best_fit(np.add.reduceat(lengths, starts), size)
    bins = np.repeat(bins, np.diff(starts, append=len(lengths)))
    order = np.argsort(bins, kind="stable")
    pieces, bins, lengths = pieces.take(order), bins[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    offsets = before - np.repeat(before[first], np.diff(first, append=len(bins)))
    kept = [pieces[name] for name in PIECES.names[:5]]
    return pa.table([*kept, first_id + bins, offsets, room[bins]], schema=PIECES)


def _first_id(level: int) -> int:
    """Where the sequence numbers of this round and task begin."""
    return (level << 56) | (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, definition: str, size: int = 2048, full: int = 4) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``size`` tokens.

    ``definition`` is the content of a byte-level tokenizer file (JSON); id 0
    follows each document's ids. Documents longer than a sequence are cut;
    their first piece may be shorter, and the others fill a sequence each. A
    null text counts as empty; repeated rows are packed each time; other
    columns are ignored; an empty table gives no rows.

    Each scan task packs its own documents by best fit. Sequences with at most
    ``full`` tokens of room are finished; the others meet in ever fewer tasks,
    where each is packed again as one item, until a single task has held what
    is left or a round saves nothing. No task takes more than a bounded
    number of pieces, however many sequences stay open.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    sequence_id and offset (place in the sequence, without gaps)."""
    shared = share(docs, encoding(definition))
    windowed = share(docs, Transducer(definition))

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return windowed().ids(text)
        return shared().encode_to_numpy(text, allowed_special="all")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), SEPARATOR)
                pieces += [(doc_id, *piece) for piece in cut(ids, size)]
        if pieces:
            columns = [*zip(*pieces), range(len(pieces)), [0] * len(pieces), [0] * len(pieces)]
            table = pa.table([pa.array(c, t) for c, t in zip(columns, PIECES.types)], schema=PIECES)
            yield from repacked(table, size, _first_id(0)).to_batches()

    def merge(level: int):
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if pieces := [b for b in batches if len(b)]:
                table = pa.Table.from_batches(pieces).cast(PIECES)
                yield from repacked(table, size, _first_id(level)).to_batches()

        return merged

    packed = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise, SPARK_PIECES), "packed")
    done = [packed.where(F.col("room") <= full)]
    waiting = packed.where(F.col("room") > full)
    while True:
        pieces, sequences = waiting.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not pieces:
            break
        tasks = -(-pieces // PACKED_TOGETHER)
        packed = keep(waiting.repartition(tasks, "sequence_id").mapInArrow(merge(len(done)), SPARK_PIECES), "packed")
        left = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if tasks == 1 or left >= sequences:
            done.append(packed)
            break
        done.append(packed.where(F.col("room") <= full))
        waiting = packed.where(F.col("room") > full)
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionAll(part)
    return whole.drop("room")
