"""Secrets in texts, found through a trigram index of each segment."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as code
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.shared import for_texts

FINDINGS = "array<struct<kind:string,start:long,end:long>>"
# Bytes of text indexed together.
SEGMENT_BYTES = 1_000_000
# Alternative spellings followed while a query is derived; beyond them the
# query only loses detail.
SPELLINGS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least
    ``least`` characters. Only ASCII letters ignore case."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


ASSIGNED = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
    ignore_case=True,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_DIGITS = Rule("hex", r"[0-9a-f]+", least=24)
# Published token formats of key files and hosted services.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
CODE_HOST_TOKEN = Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}")
CHAT_TOKEN = Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}")
RULES = (ASSIGNED, ACCESS_KEY, HEX_DIGITS, PRIVATE_KEY, SIGNED_TOKEN, CODE_HOST_TOKEN, CHAT_TOKEN)

# A query holds for a text that has every trigram of at least one of its sets.
# None holds for every text.
Query = frozenset[frozenset[bytes]] | None


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    if len(a) * len(b) > SPELLINGS:
        return min(a, b, key=len)
    return frozenset(x | y for x in a for y in b)


def _either(queries: list[Query]) -> Query:
    return None if any(q is None for q in queries) else frozenset().union(*queries)


def _spelled(spellings: set[str]) -> Query:
    sets = []
    for s in spellings:
        b = s.encode().lower()
        sets.append(frozenset(b[i : i + 3] for i in range(len(b) - 2)))
    return frozenset(sets) if all(sets) else None


def _derive(tree) -> tuple[set[str] | None, Query]:
    """What a pattern's matches must hold: all their spellings, if few, and a
    query for the rest."""
    run, query = {""}, None
    exact = True
    for op, value in tree:
        spellings: set[str] | None = None
        inner: Query = None
        if op is code.LITERAL:
            spellings = {chr(value)}
        elif op is code.IN and all(o is code.LITERAL for o, _ in value):
            spellings = {chr(v) for _, v in value}
        elif op is code.SUBPATTERN:
            spellings, inner = _derive(value[3])
        elif op is code.BRANCH:
            branches = [_derive(b) for b in value[1]]
            if all(s is not None for s, _ in branches):
                spellings = set().union(*(s for s, _ in branches))
            inner = _either([_both(q, _spelled(s) if s is not None else None) for s, q in branches])
        elif op in (code.MAX_REPEAT, code.MIN_REPEAT):
            low, high, item = value
            found, below = _derive(item)
            if found is not None and (low, high) == (0, 1):
                spellings = found | {""}
            elif low:
                inner = _both(below, _spelled(found) if found is not None else None)
        elif op is code.AT:
            spellings = {""}
        if spellings is not None and len(run) * len(spellings) <= SPELLINGS:
            run = {a + b for a in run for b in spellings}
        else:
            query = _both(_both(query, _spelled(run)), inner)
            run, exact = {""}, False
    return (run, None) if exact else (None, _both(query, _spelled(run)))


def trigram_query(rule: Rule) -> Query:
    """The trigrams, in lower case, that every match of a rule must contain;
    None if it has no such trigrams and every text must be read."""
    spellings, query = _derive(regex_tree.parse(rule.pattern))
    return _spelled(spellings) if spellings is not None else query


class Scanner:
    """Applies rules to segments of texts by way of an inverted index."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, r.compiled(), trigram_query(r)) for r in rules]
        wanted = sorted({t for _, _, q in self.rules if q for terms in q for t in terms})
        self.number = {t: i for i, t in enumerate(wanted)}
        self.numbers = np.full(1 << 24, len(wanted), np.uint16)
        for t, i in self.number.items():
            self.numbers[int.from_bytes(t, "big")] = i

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """For each wanted trigram, which texts of the segment hold it."""
        held = np.zeros((len(self.number) + 1, len(texts)), bool)
        # Two zero bytes keep trigrams from reaching into the next text.
        ends = np.cumsum([len(t) + 2 for t in texts])
        raw = np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8).astype(np.uint32)
        terms = self.numbers[(raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]]
        places = np.flatnonzero(terms < len(self.number))
        held[terms[places], np.searchsorted(ends, places, side="right")] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """Texts of the segment whose postings satisfy a query."""
        if query is None:
            return np.arange(held.shape[1])
        fits = np.zeros(held.shape[1], bool)
        for terms in query:
            fits |= np.logical_and.reduce([held[self.number[t]] for t in terms])
        return np.flatnonzero(fits)

    def segment(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        held = self.postings([t.encode().lower() for t in texts])
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, held):
                for m in pattern.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), number, m.end()))
        return [[(self.rules[n][0].kind, start, end) for start, n, end in sorted(spans)] for spans in found]

    def scan(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        found: list[list[tuple[str, int, int]]] = []
        segment: list[str] = []
        size = 0
        for text in texts:
            segment.append(text or "")
            size += len(segment[-1])
            if size >= SEGMENT_BYTES:
                found += self.segment(segment)
                segment, size = [], 0
        return found + self.segment(segment) if segment else found


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of each text: kind, start and end (exclusive), in characters,
    ordered by start, then by the order of ``rules``.

    Matches of one rule are leftmost and do not overlap; those of different
    rules may. A null or empty text has none."""

    def begin() -> Callable[[list[str | None]], list]:
        scanner = Scanner(rules)
        return lambda texts: [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in scanner.scan(texts)]

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return for_texts(text, begin, FINDINGS, pa.list_(span))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its own columns and the spans of its secrets in ``secrets``,
    which replaces a column of that name. Texts are read whole; repeated rows
    get equal spans, and an empty table gives no rows."""
    return docs.withColumn("secrets", secret_spans(F.col("text"), rules))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with every stretch that spans cover, in order of their starts,
    replaced by one mask."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mask``; null stays null."""

    def begin() -> Callable[[list[str | None]], list]:
        scanner = Scanner(rules)
        return lambda texts: [t and masked(t, spans, mask) for t, spans in zip(texts, scanner.scan(texts))]

    return for_texts(text, begin, "string", pa.string())
