"""A training corpus from raw documents, stage by stage.

Each stage takes a session, the documents its predecessor left and the folder of
the source tables, and works on all of them. All but the last return documents
with the columns they came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import jobs, language, mixing, near_duplicates, packing, secret_scan
from tallystar.llm.scratch import keep


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, those with a null or empty
    text among them; name the language of those that came without one."""
    model = language.fit_languages(docs)
    judged = docs.select(F.struct("*").alias("row"), language.language(F.col("text"), model, docs).alias("found"))
    known = judged.where((F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= 0.5))
    named = F.coalesce("row.lang", "found.lang")
    return known.select(F.col("row").withField("lang", named).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Null and empty texts
    form one group."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask, and count the characters of
    each text again in ``n_chars``, which the documents must have. Null texts stay
    null."""
    cleaned = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents until every language reaches its weight; none is lost,
    those with a null or empty text included."""
    _, rates = jobs.language_rates(docs)
    return mixing.mix(docs, rates)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), size=2048)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each stage's
    result is written and read again as the next one's documents."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
