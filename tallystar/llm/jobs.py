"""The corpus operators applied to the tables of a folder.

Each job takes a session and the folder that holds the tables ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet, works on every row and
returns its full result. Tokenizer files are read from ``tokenizers``, a local
folder of the process that submits the job, by default the one the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import (
    importance,
    language,
    mixing,
    near_duplicates,
    nearest,
    packing,
    quality,
    secret_scan,
    token_counts,
    token_streams,
    top_scores,
    url_rules,
)
from tallystar.llm.vector_grid import usable
from tallystar.sources.tables import table_path

BASE_SECRETS = ("assign", "access", "hex")
# The fold whose documents teach no language, and the one that teaches no quality.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
# Host, path and verdict: one top-level domain is allowed; parts of some sites are blocked.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Parts of the corpus that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str, folder: str | None = None) -> str:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for measuring."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def language_rates(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages of a corpus, and how often to use each of its documents so
    that they reach their weights. Every document is used at least once. Weights
    of languages that no document has fall away.

    Documents with a language teach the classifier; all are rated on their text."""
    model = mixing.fit_domains(docs.select("doc_id", "text", F.col("lang").alias("domain")))
    weights = {name: weight for name, weight in LANGUAGE_WEIGHTS.items() if name in model.domains}
    return model.domains, mixing.document_rates(docs, model, weights, least=1.0)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, its share in each language and its rate of use."""
    languages, rates = language_rates(read(spark, data_dir, "documents"))
    shares = [F.get("shares", F.lit(i)).alias(f"share_{name}") for i, name in enumerate(languages)]
    return rates.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "tokens", *shares, "rate")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its group
    of documents linked by steps of at most two bits."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the three base kinds, a digest of their
    spans and all spans, written ``kind:start:end`` and joined by commas."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(written(of_kinds(*BASE_SECRETS)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    docs = read(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json", tokenizers), size=2048)


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth
    vector, exactly, with components in whole 1024ths."""
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = (
        read(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select("vec_id", weights.alias("vector"))
    )
    return top_scores.top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from a model that never saw the labels of
    the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out(QUALITY_FOLDS, QUALITY_HELD_OUT))
    model = quality.fit_quality(labels.select("doc_id", F.col("quality").alias("label")), docs)
    return quality.score_quality(docs, model, accepted=0.3).select(
        "doc_id", held_out(QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw
    the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"),
        F.col("predicted.lang").alias("lang_pred"),
        "predicted.score",
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    docs = read(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json", tokenizers), limit=2048)


def token_round_trips(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the text they
    decode to."""
    docs = read(spark, data_dir, "documents")
    tokens = token_streams.encode_and_decode(docs, tokenizer("word_bpe_49k.json", tokenizers))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the
    benchmark texts; every document's weight, score and rank."""
    docs, target = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    return importance.resample(docs, target, percent=10, seed=2024)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule; pages that no
    rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules, default="allow")
