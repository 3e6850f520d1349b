"""Token counts under a byte-pair vocabulary with word ends."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from tallystar.llm.shared import for_texts, share

# Piece lengths remembered by one Python worker.
REMEMBERED = 500_000
# Characters of pieces merged in one set of arrays.
BATCH_CHARACTERS = 4_000_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    spare = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in printable else next(spare)) for b in range(256)]


# Characters that composing may change; those below them stay as they are.
COMPOSING = re.compile("[^\0-\u02ff]")


def folded(text: str) -> str:
    """A text with its characters composed (NFC) and its letters lowered.

    Python and the library may know different versions of Unicode, so the
    library composes. Letters are lowered one by one: a final capital sigma
    gives σ."""
    if COMPOSING.search(text):
        text = normalizers.NFC().normalize_str(text).replace("Σ", "σ")
    return text.lower()


class MergeTable:
    """Byte-pair merges of a tokenizer file, applied to many pieces at once.

    The file must hold a BPE model whose normalizer composes (NFC), joins white
    space and lowers letters, and whose pieces are the matches of one pattern."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer file holds another kind of model")
        self.piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters])
        self.last = np.array([vocab[x + end] for x in letters])
        self.size = len(vocab)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        made = np.array([vocab[a + b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order, made
        self.lengths: dict[str, int] = {}

    def pieces(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text, and how many special tokens it spells out."""
        specials = 0
        if "<|" in text:
            parts = self.special.split(text)
            specials = len(parts) - 1
        else:
            parts = [text]
        found: list[str] = []
        for part in parts:
            found += self.piece.findall(folded(part))
        return found, specials

    def count(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each non-empty piece once every merge is applied.

        The pieces' symbols lie end to end in one array. Each step finds the
        lowest-ranked adjacent pair of every piece and merges all its places in
        that piece; pieces without a known pair drop out of the arrays."""
        encoded = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        counts = lengths.copy()
        unknown = len(self.ranks)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), unknown - 1)
            ranks = np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], unknown)
            ranks = np.append(ranks, unknown)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            merging = (ranks == np.repeat(lowest, sizes)) & (ranks < unknown)
            places = np.flatnonzero(merging)
            if not len(places):
                break
            # In a run of overlapping places, as in "aaaa", every second one merges.
            first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            within = np.arange(len(places)) - np.repeat(first, np.diff(first, append=len(places)))
            places = places[within % 2 == 0]
            symbols[places] = self.made[ranks[places]]
            np.subtract.at(counts, owner[places], 1)
            left = np.repeat(lowest < unknown, sizes)
            left[places + 1] = False
            symbols, owner = symbols[left], owner[left]
        return counts

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember the lengths of pieces not met before."""
        waiting: list[str] = []
        characters = 0
        for piece in pieces:
            waiting.append(piece)
            characters += len(piece)
            if characters >= BATCH_CHARACTERS:
                self.lengths.update(zip(waiting, self.count(waiting).tolist()))
                waiting, characters = [], 0
        if waiting:
            self.lengths.update(zip(waiting, self.count(waiting).tolist()))

    def token_counts(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; null counts as empty."""
        split = [self.pieces(text or "") for text in texts]
        if len(self.lengths) > REMEMBERED:
            self.lengths.clear()
        known = self.lengths
        self.learn({p for found, _ in split for p in found if p not in known})
        return [specials + sum(map(known.__getitem__, found)) for found, specials in split]


def token_count(text: Column, definition: str, df: DataFrame) -> Column:
    """The number of tokens of each text of ``df``.

    ``definition`` is the content of the tokenizer file (JSON). No begin or end
    token is added; the spelling of a special token inside a text counts as
    that token. Texts are counted whole."""
    shared = share(df, MergeTable(definition))
    return for_texts(text, lambda: shared().token_counts, "long", pa.int64())


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of
    every row of ``docs`` (doc_id, text); other columns are ignored. A null
    text counts as empty, with no bytes and no tokens. Repeated rows have equal
    counts; an empty table gives no rows."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), definition, docs).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
