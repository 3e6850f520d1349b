"""Language identification by known words, with character n-grams for the rest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.shared import for_texts, share

UNDETERMINED = "und"
# Runs of letters; Python's \w also holds numerals such as one half.
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
# Parts in which the terms of a language are ranked at first.
RANKED_APART = 64
# Letters of a long word whose n-grams are taken at a time.
STRETCH = 100
# Words, and n-grams of unseen words, remembered by one Python worker.
REMEMBERED = 1_000_000


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams.

    ``words`` and ``grams`` map a word, and an n-gram of a word padded with a
    space on either side, to its term. A term of a given size (0 for a word)
    has the log frequency ``lacking[size]`` in languages that lack it. It gains
    ``gains`` in those that have it: term t in the languages numbered
    ``having[starts[t]:starts[t + 1]]``. So the model grows with what languages
    have, not with the number of terms times that of languages."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    sizes: np.ndarray
    starts: np.ndarray
    having: np.ndarray
    gains: np.ndarray
    lacking: np.ndarray
    prior: np.ndarray
    seen: dict[str, Sequence[int]] = field(default_factory=dict)
    remembered: int = 0

    def terms(self, word: str) -> Sequence[int]:
        """The term of a known word; the longest n-grams of an unseen one that
        are known at all."""
        known = self.seen.get(word)
        if known is None:
            known = (self.words[word],) if word in self.words else self.backoff(word)
            if self.remembered > REMEMBERED:
                self.seen, self.remembered = {}, 0
            self.seen[word] = known
            self.remembered += 1 + len(known)
        return known

    def backoff(self, word: str) -> Sequence[int]:
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            found = map(self.grams.get, [padded[i : i + n] for i in range(len(padded) - n + 1)])
            if grams := tuple(g for g in found if g is not None):
                return grams
        return ()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        counts = Counter(WORD.findall((text or "").lower()))
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNDETERMINED, 0.0
        found = list(map(self.terms, counts))
        parts = np.fromiter(map(len, found), np.int64, len(found))
        terms = np.fromiter(chain.from_iterable(found), np.int64, parts.sum())
        # An unseen word counts as the mean of its n-grams.
        weights = np.repeat(np.fromiter(counts.values(), float, len(counts)) / np.maximum(parts, 1), parts)
        held = self.starts[terms + 1] - self.starts[terms]
        entries = np.arange(held.sum()) + np.repeat(self.starts[terms + 1] - np.cumsum(held), held)
        gained = np.bincount(self.having[entries], self.gains[entries] * np.repeat(weights, held), len(self.languages))
        scores = self.prior + np.bincount(self.sizes[terms], weights, LONGEST_GRAM + 1) @ self.lacking + gained
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _largest(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` commonest terms of each language and size.

    Parts of each language are ranked first, so that no task ranks all its terms."""
    key = ["lang", "size"]
    for part in ([F.pmod(F.xxhash64("term"), F.lit(RANKED_APART))], []):
        order = Window.partitionBy(*key, *part).orderBy(F.desc("n"), "term")
        counts = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")
    return counts


def fit_languages(labelled: DataFrame, max_documents: int = 20_000, max_terms: int = 5_000) -> LanguageModel:
    """Fit a model to ``labelled`` (doc_id, text, lang).

    ``max_documents`` bounds the rows used, drawn by a hash of doc_id. Every
    language stays; ``max_terms`` bounds its words and its n-grams of each length,
    of which the rarest tell languages apart only in very short texts. Rows without
    text or lang teach nothing; no rows give a model that finds every text
    undetermined."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], {}, {}, *[np.zeros(0)] * 6)
    portion = min(1.0, max_documents / sum(r["count"] for r in sizes))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < portion * (1 << 20))
    words = (
        drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
        .where("term <> ''")
        .groupBy("lang", "term")
        .agg(F.count("*").alias("n"))
    )
    # Stretches overlap, so that each n-gram begins in the first letters of one of them.
    stretches = F.regexp_extract_all(
        F.concat(F.lit(" "), "term", F.lit(" ")), F.lit(f"(?=(.{{1,{STRETCH + LONGEST_GRAM - 1}}})).{{1,{STRETCH}}}"), F.lit(1)
    )
    grams = (
        words.select("lang", "n", F.explode(stretches).alias("letters"))
        .select("lang", "n", "letters", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size"))
        .where("length(letters) >= size")
        .select("lang", "n", "size", F.explode(F.expr(f"transform(sequence(1, least({STRETCH}, length(letters) - size + 1)), i -> substr(letters, i, size))")).alias("term"))
        .groupBy("lang", "size", "term")
        .agg(F.sum("n").alias("n"))
    )
    counted = _largest(words.withColumn("size", F.lit(0)).unionByName(grams), max_terms)
    counts = counted.select("lang", "size", "term", "n").orderBy("size", "term", "lang").toArrow().to_pandas()
    size, n = counts["size"].to_numpy(np.int64), counts["n"].to_numpy(float)
    having = np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(counts) else np.zeros(0, np.int64)
    # A term's rows lie together; the first of them names it.
    first = np.flatnonzero(~counts.duplicated(["size", "term"]).to_numpy())
    maps: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for term, (text, of_size) in enumerate(zip(counts["term"].to_numpy()[first], size[first])):
        maps[of_size == 0][text] = term
    # Every count is raised by a half, so that no frequency is zero.
    totals = np.ones((LONGEST_GRAM + 1, len(languages)))
    np.add.at(totals, (size, having), n)
    per_language = np.array([r["count"] for r in sorted(sizes, key=lambda r: r["lang"])], float)
    return LanguageModel(
        languages,
        words=maps[True],
        grams=maps[False],
        sizes=size[first],
        starts=np.append(first, len(counts)),
        having=having,
        gains=np.log(2 * n + 1),
        lacking=np.log(0.5 / totals),
        prior=np.log(per_language / per_language.sum()),
    )


def language(text: Column, model: LanguageModel, df: DataFrame) -> Column:
    """A struct of the predicted ``lang`` and its ``score`` for each text of ``df``.

    A text that is null or holds no letter is undetermined (``und``) with
    score 0. The model is bounded when it is fitted, and sent to each executor
    once."""
    shared = share(df, model)

    def begin() -> Callable[[list[str | None]], list[dict]]:
        return lambda texts: [dict(zip(("lang", "score"), shared().predict(t))) for t in texts]

    return for_texts(text, begin, "lang string, score double", pa.struct([("lang", pa.string()), ("score", pa.float64())]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with its own columns and a struct column ``predicted`` of lang
    and score, which replaces a column of that name. Repeated rows get equal
    predictions, and an empty table gives no rows."""
    return docs.withColumn("predicted", language(F.col("text"), model, docs))
