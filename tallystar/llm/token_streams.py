"""Byte-pair encoding and decoding in constant memory.

A merge can change tokens behind it only through a chain of later merges, each of
which reaches back over one more token. The longest such chain in the merge list
bounds how far a token can lie behind the bytes read and still change: the
lookahead. A long piece is therefore encoded window by window, and each token
leaves as soon as it lies that far back.
"""

from __future__ import annotations

import codecs
import heapq
import json
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.shared import for_texts, share
from tallystar.llm.token_counts import byte_letters, folded

# Characters of a text that are normalised and split at a time.
PART = 100_000
# Encoded pieces that one Python worker remembers, and the longest of them.
REMEMBERED, SHORT = 300_000, 40
# Ids that are decoded at a time.
IDS_TOGETHER = 100_000
# How byte-level vocabularies split a text if their file names no pattern. Runs are
# possessive: giving characters back would never make them match.
BYTE_LEVEL_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Symbols that must follow a token before no further text can change it.

    Two texts with the same beginning are merged alike up to some border. It
    moves back only when a merge joins the token before it, in one text, to what
    follows; the next such merge ranks later and its right part begins with that
    token. So the borders' moves form a chain of merges, and the longest chain,
    measured by the tokens passed, is sufficient."""
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class Transducer:
    """Encodes and decodes texts as a tokenizer file (JSON) says.

    The file holds byte pairs over byte letters, with or without word ends. Its
    special tokens are recognised inside texts; nothing else is added."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("the tokenizer file holds another kind of model")
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        # A word end belongs to the symbol of the last byte, which may change too.
        self.lookahead = sufficient_lookahead([(a, b.removesuffix(self.end)) for a, b in merges]) + 1
        self.sizes = {i: len(token.removesuffix(self.end)) for token, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        if [s["type"] for s in steps] not in ([], ["NFC", "Replace", "Lowercase"]):
            raise ValueError("the tokenizer file normalises texts in another way")
        self.folds = bool(steps)
        splits = (spec["pre_tokenizer"].get("pretokenizers") or [{}])[0]
        self.piece = regex.compile(splits["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN)
        self.spelled = self._spellings(spec["decoder"])
        # Bytes of the space that a joined text doesn't begin with.
        self.gap = 0 if spec["decoder"] else 1
        self.known: dict[str, tuple[int, ...]] = {}

    def _spellings(self, decoder: dict | None) -> dict[int, bytes]:
        """The bytes that each token adds to a decoded text. A file without a
        decoder joins the tokens' own letters by spaces."""
        every = {i: token for token, i in (self.vocab | self.special).items()}
        if decoder is None:
            return {i: f" {token}".encode() for i, token in every.items()}
        byte = {letter: b for b, letter in enumerate(self.letters)}
        return {i: bytes(byte[x] for x in token) if all(x in byte for x in token) else token.encode() for i, token in every.items()}

    def merged(self, symbols: list[int]) -> list[int]:
        """Symbols after all merges, lowest rank first, from left to right."""
        ranks, count = self.ranks, len(symbols)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        pairs = map(ranks.get, zip(symbols, symbols[1:]))
        waiting = [(found[0], i, found[1]) for i, found in enumerate(pairs) if found]
        heapq.heapify(waiting)
        while waiting:
            rank, i, made = heapq.heappop(waiting)
            j = after[i]
            if j >= count or symbols[i] < 0 or ranks.get((symbols[i], symbols[j]), (-1,))[0] != rank:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                if found := ranks.get((made, symbols[k])):
                    heapq.heappush(waiting, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := ranks.get((symbols[h], made))):
                heapq.heappush(waiting, (found[0], h, found[1]))
        return [s for s in symbols if s >= 0]

    def piece_ids(self, piece: str) -> Iterator[Sequence[int]]:
        """The ids of one piece, in parts, each handed on once it is stable."""
        vocab, letters = self.vocab, self.letters
        raw = piece.encode()
        if len(raw) <= 4 * self.lookahead:
            symbols = [vocab[letters[b]] for b in raw]
            symbols[-1] = vocab[letters[raw[-1]] + self.end]
            ids = tuple(self.merged(symbols))
            if len(piece) <= SHORT:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[piece] = ids
            yield ids
            return
        start, window = 0, 4 * self.lookahead
        while start < len(raw):
            part = raw[start : start + window]
            symbols = [vocab[letters[b]] for b in part]
            last = start + window >= len(raw)
            if last:
                symbols[-1] = vocab[letters[part[-1]] + self.end]
            ids = self.merged(symbols)
            if last:
                yield ids
                return
            ends = np.cumsum([self.sizes[i] for i in ids])
            stable = int(np.searchsorted(ends, len(part) - self.lookahead, side="right"))
            yield ids[:stable]
            start += int(ends[stable - 1])

    def parts(self, text: str) -> Iterator[str]:
        """A text in parts that can be normalised and split alone: each but the
        last ends before white space that follows something else."""
        start = 0
        while len(text) - start > PART:
            border = regex.compile(r"\S(?=\s)").search(text, start + PART)
            if not border:
                break
            yield text[start : border.end()]
            start = border.end()
        yield text[start:]

    def encode(self, text: str | None) -> Iterator[Sequence[int]]:
        """The ids of a text, in parts; null counts as empty."""
        text = text or ""
        start = 0
        for found in chain(self.specials.finditer(text) if "<" in text else (), [None]):
            for part in self.parts(text[start : found.start() if found else len(text)]):
                for piece in self.piece.findall(self.normal(part)):
                    if ids := self.known.get(piece):
                        yield ids
                    else:
                        yield from self.piece_ids(piece)
            if found:
                yield (self.special[found[0]],)
                start = found.end()

    def normal(self, text: str) -> str:
        return folded(text) if self.folds else text

    def decode(self, parts: Iterator[Sequence[int]]) -> Iterator[str]:
        """The text of ids that arrive in parts, piece by piece. Bytes wait until they complete a
        character; what never does becomes a replacement mark."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        skipped = self.gap
        for ids in parts:
            spelled = b"".join(map(self.spelled.__getitem__, ids))
            yield state.decode(spelled[skipped:])
            skipped = 0 if spelled else skipped
        yield state.decode(b"", final=True)



    def ids(self, text: str | None) -> np.ndarray:
        """All ids of a text."""
        return np.fromiter(chain.from_iterable(self.encode(text)), np.int32)

    def text(self, ids: Sequence[int] | np.ndarray | None) -> str:
        """The text of all its ids; null counts as empty."""
        ids = np.asarray([] if ids is None else ids, np.int32)
        return "".join(self.decode(ids[i : i + IDS_TOGETHER].tolist() for i in range(0, len(ids), IDS_TOGETHER)))


def encode(text: Column, definition: str, df: DataFrame) -> Column:
    """The ids of each text of ``df``, as an array, under a tokenizer file
    (``definition``, its content); null counts as empty."""
    transducer = share(df, Transducer(definition))
    return for_texts(text, lambda: lambda texts: list(map(transducer().ids, texts)), "array<int>", pa.list_(pa.int32()))


def decode(ids: Column, definition: str, df: DataFrame) -> Column:
    """The text of each array of ids of ``df``; null counts as empty."""
    transducer = share(df, Transducer(definition))
    return for_texts(ids, lambda: lambda rows: list(map(transducer().text, rows)), "string", pa.string())


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, the ids of the whole text and the text they decode to (decoded),
    for every row of ``docs`` (doc_id, text); other columns are ignored.

    Both are made in one pass by the same worker. Repeated rows give equal
    results; an empty table gives no rows."""
    transducer = share(docs, Transducer(definition))

    def begin() -> Callable[[list[str | None]], list[dict]]:
        def both(text: str | None) -> dict:
            ids = transducer().ids(text)
            return {"ids": ids, "decoded": transducer().text(ids)}

        return lambda texts: list(map(both, texts))

    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
    found = for_texts(F.col("text"), begin, "ids array<int>, decoded string", kind)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
