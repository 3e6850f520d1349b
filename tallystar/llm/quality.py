"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep
from tallystar.llm.shared import for_texts, share

# Bytes by kind: letters a (all bytes beyond ASCII too) or A, digits 0, white space; the rest as they are.
KINDS = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else 32 if b <= 32 else b
    for b in range(256)
)
# The term for a word that repeats the one before it.
AGAIN = "\0again"


def terms(text: str | None) -> Counter[str]:
    """Counts of a text's terms: its words in lower case, their shapes and the
    repetitions of a word right after itself.

    A shape has one character for each run of one kind of character: ``Aa,``
    for "Well,". It starts with a zero character, which no word holds."""
    text = text or ""
    words = text.lower().split()
    counts = Counter(words)
    kinds = np.frombuffer(text.encode(errors="replace").translate(KINDS), np.uint8)
    runs = kinds[np.flatnonzero(np.diff(kinds, prepend=0))].tobytes().decode()
    for shape, n in Counter(runs.split()).items():
        counts["\0" + shape] = n
    if again := sum(map(eq, words, words[1:])):
        counts[AGAIN] = again
    return counts


@dataclass
class QualityModel:
    """Labelled documents as unit vectors in a latent space.

    ``numbers`` holds the known terms; ``directions`` has the latent vector of
    each, already weighted by its rarity."""

    numbers: dict[str, int]
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    neighbours: int = 15

    def known(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and damped counts of the known terms of a text."""
        found = [(i, n) for term, n in terms(text).items() if (i := self.numbers.get(term)) is not None]
        numbers, counts = np.array(found, np.int64).reshape(-1, 2).T
        return numbers, 1 + np.log(np.maximum(counts, 1), dtype=np.float32)

    def latent(self, texts: Iterable[str | None]) -> np.ndarray:
        found = (self.known(t) for t in texts)
        return unit(np.stack([weights @ self.directions[numbers] for numbers, weights in found]))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled documents,
        weighted by cosine similarity; the share among all of them for a text
        that is like none."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similar = self.latent(texts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0)
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, votes, self.labels.mean()), 0, 1).astype(float)


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(lengths > 0, lengths, 1)).astype(np.float32)


def latent_directions(weights: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of a matrix as columns, each divided
    by its singular value, by repeated projection of a random start."""
    size = min(dimensions, *weights.shape)
    basis = np.random.default_rng(11).standard_normal((weights.shape[1], size)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(weights.T @ (weights @ basis))[0]
    _, sizes, turned = np.linalg.svd(weights @ basis, full_matrices=False)
    return (basis @ turned.T) / np.maximum(sizes, sizes[:1].max(initial=0) * 1e-3 + 1e-9)


def fit_quality(
    labels: DataFrame, docs: DataFrame, max_documents: int = 5_000, max_terms: int = 4_000, dimensions: int = 16, neighbours: int = 15
) -> QualityModel:
    """Fit a model to ``labels`` (doc_id, label: 0 or 1) of ``docs`` (doc_id, text).

    About ``max_documents`` labels, drawn by a hash of doc_id, and the
    ``max_terms`` terms found in most of their texts are used, which bounds the
    model. Rows without text or label teach nothing; without any row left,
    every score is one half."""
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int")).distinct()
    share_of = min(1.0, max_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share_of * (1 << 20))
    # The parameter bounds the chosen labels, so texts need no shuffle to meet them.
    drawn = keep(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")

    held = for_texts(F.col("text"), lambda: lambda texts: [list(terms(t)) for t in texts], "array<string>", pa.list_(pa.string()))
    common = (
        drawn.select(F.explode(held).alias("term"))
        .groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
        .limit(max_terms)
        .collect()
    )
    model = QualityModel({r["term"]: i for i, r in enumerate(common)}, neighbours=neighbours)
    if not common:
        return model
    shared = share(drawn, model)

    known = pa.struct([("numbers", pa.list_(pa.int64())), ("weights", pa.list_(pa.float32()))])

    def counted() -> Callable[[list[str | None]], list[dict]]:
        return lambda texts: [dict(zip(("numbers", "weights"), shared().known(t))) for t in texts]

    found = for_texts(F.col("text"), counted, "numbers array<long>, weights array<float>", known)
    rows = drawn.select("label", found.alias("terms")).select("label", "terms.*").toArrow()
    weights = np.zeros((len(rows), len(common)), np.float32)
    for row, numbers, values in zip(weights, rows["numbers"], rows["weights"]):
        row[numbers.values.to_numpy()] = values.values.to_numpy()
    rarity = np.log((1 + len(rows)) / np.array([r["count"] for r in common], np.float32)) + 1
    directions = latent_directions(unit(weights * rarity), dimensions)
    model.directions = (directions * rarity[:, None]).astype(np.float32)
    model.vectors = unit(weights @ model.directions)
    model.labels = rows["label"].to_numpy().astype(np.float32)
    return model


def quality_score(text: Column, model: QualityModel, df: DataFrame) -> Column:
    """The quality of each text of ``df``, from 0 to 1. Null counts as empty."""
    shared = share(df, model)
    return for_texts(text, lambda: shared().scores, "double", pa.float64())


def score_quality(docs: DataFrame, model: QualityModel, accepted: float = 0.3) -> DataFrame:
    """``docs`` with its own columns, ``score`` and ``predicted`` (1 from
    ``accepted`` on, else 0), which replace columns of these names. Every row is
    scored on its whole text alone; equal texts get equal scores, and an empty
    table gives no rows."""
    return docs.withColumn("score", quality_score(F.col("text"), model, docs)).withColumn(
        "predicted", (F.col("score") >= accepted).cast("int")
    )
