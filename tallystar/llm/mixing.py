"""Mixing a corpus to target shares of its domains, with soft membership.

Everything here is DataFrame operations; only a few numbers per domain reach
the process that submits the job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.scratch import keep, row_key

# A term no word equals; it stands for the document itself.
DOCUMENT = " "
NOT_LETTERS = r"[^\p{L}]+"
# Shares of a document are whole multiples of one over this.
GRAINS = 100


@dataclass(frozen=True)
class DomainModel:
    """Log frequencies of ``terms`` in each of ``domains``: columns term, word
    (0 for the term that stands for a document), w0, w1 and so on. The table is
    bounded when the model is fitted. ``prior`` has the log frequency of each
    domain itself."""

    domains: list[str]
    terms: DataFrame
    prior: list[float]


def _terms(text: Column) -> Column:
    return F.concat(F.array(F.lit(DOCUMENT)), F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_LETTERS))


def fit_domains(
    labelled: DataFrame, max_documents: int = 20_000, max_terms: int | None = 20_000
) -> DomainModel:
    """Fit a naive Bayes classifier to a table of labelled texts (doc_id, text,
    domain).

    About ``max_documents`` rows, drawn by a hash of doc_id, bound the model.
    Every domain stays, at one column each. Only the ``max_terms`` most frequent
    words count; None keeps all words of the drawn rows, which makes the table
    several times larger and tells apart texts that hold rare words alone. Rows
    without text or domain teach nothing."""
    labelled = labelled.where("text is not null and domain is not null")
    sizes = labelled.groupBy("domain").count().collect()
    domains = sorted(r["domain"] for r in sizes)
    share = min(1.0, max_documents / max(1, sum(r["count"] for r in sizes)))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    seen = [F.count(F.when(F.col("domain") == name, 1)).alias(f"n{i}") for i, name in enumerate(domains)]
    terms = (
        labelled.where(drawn)
        .select("domain", F.explode(_terms(F.col("text"))).alias("term"))
        .where("term <> ''")
        .groupBy("term")
        .agg(F.count("*").alias("n"), *seen)
    )
    if max_terms is not None:
        terms = terms.orderBy((F.col("term") == DOCUMENT).desc(), F.desc("n"), "term").limit(max_terms + 1)
    counts = keep(terms, "domain-terms")
    places = range(len(domains))
    word = (F.col("term") != DOCUMENT).cast("int")
    totals = counts.agg(F.count("*"), *[F.sum(word * F.col(f"n{i}")) for i in places]).first()
    logs = [word * F.log((F.col(f"n{i}") + 0.5) / ((totals[i + 1] or 0) + 0.5 * totals[0])) for i in places]
    documents = {r["domain"]: r["count"] for r in sizes}
    return DomainModel(
        domains,
        counts.select("term", word.alias("word"), *[x.alias(f"w{i}") for i, x in enumerate(logs)]),
        [math.log(documents[d] / sum(documents.values())) for d in domains],
    )


def domain_shares(docs: DataFrame, model: DomainModel, evidence: int = 20) -> DataFrame:
    """How far each document belongs to each domain.

    ``docs`` needs doc_id and text. Returns one row for each distinct pair of
    them: doc_id, text_key (a hash of the pair), copies, tokens (words) and
    shares, the posterior probability of every domain in the model's order.
    Words weigh as if the text had at most ``evidence`` known ones, so a long
    text that mixes domains belongs to several. A text without known words has
    the shares of the labelled documents.

    The words of a document are summed where they are read; one row per
    document is shuffled."""
    places = range(len(model.domains))
    summed = (
        # The key is made before the words part, or it would be made for each of them.
        docs.select("doc_id", row_key().alias("text_key"), _terms(F.col("text")).alias("terms"))
        .select("doc_id", "text_key", F.explode("terms").alias("term"))
        .where("term <> ''")
        # The model is bounded by its fit.
        .join(F.broadcast(model.terms), "term", "left")
        .groupBy("text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("terms"),
            F.count("word").alias("known"),
            F.sum("word").alias("known_words"),
            *[F.sum(f"w{i}").alias(f"w{i}") for i in places],
        )
        # Each row has one term that stands for the document.
        .withColumn("copies", F.col("known") - F.col("known_words"))
    )
    weight = F.least(F.lit(1.0), evidence * F.col("copies") / F.greatest("known_words", F.lit(1))) / F.col("copies")
    logs = [F.lit(model.prior[i]) + weight * F.col(f"w{i}") for i in places]
    whole = lambda xs: F.aggregate(xs, F.lit(0.0), lambda total, x: total + x)
    scaled = lambda xs, to: F.transform(xs, lambda x: x * to / whole(xs))
    return (
        summed.select("doc_id", "text_key", "copies", ((F.col("terms") - F.col("copies")) / F.col("copies")).cast("long").alias("tokens"), F.array(*logs).cast("array<double>").alias("logs"))
        .withColumn("odds", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))))
        .withColumn("grains", F.transform(scaled(F.col("odds"), GRAINS), lambda x: F.round(x)))
        .select("doc_id", "text_key", "copies", "tokens", scaled(F.col("grains"), 1).alias("shares"))
    )


def _rate(shares: Column, steps: list[list[float]], least: float) -> Column:
    """The rate of a document after all steps of the descent."""
    start = F.lit(max(1.0, least))
    if not steps:
        return start
    along = lambda step: F.aggregate(F.zip_with(shares, step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(taken, start, lambda rate, step: F.greatest(F.lit(least), rate - along(step)))


def fit_rates(
    shares: DataFrame,
    domains: Sequence[str],
    weights: dict[str, float],
    least: float = 0.0,
    total: float | None = None,
    rounds: int = 50,
    tolerance: float = 1e-4,
) -> Column:
    """Rates of documents that bring the expected tokens of each domain to its
    target, as a column over ``shares``.

    ``weights`` gives the targets as parts of ``total`` tokens, by default the
    fewest at which no domain has to shrink. A weight for a domain that isn't in
    ``domains`` raises ValueError, unless there are no domains at all. Domains
    without a weight, or without tokens, keep what they have. No rate is below ``least`` (0 or
    more), so targets may stay out of reach; the nearest totals result.

    Projected gradient descent on the squared relative error. Its step depends
    only on a document's shares, so all documents with equal shares, of which
    there are boundedly many, descend together. Relative to the tokens a domain
    has, the largest curvature is one, and a full step never overshoots."""
    if domains and (unknown := sorted(weights.keys() - set(domains))):
        raise ValueError(f"no labelled text has the domains {unknown}")
    groups = keep(shares.groupBy("shares").agg(F.sum(F.col("tokens") * F.col("copies")).alias("tokens")), "domain-shares")
    expected = lambda rate: [F.sum(F.col("tokens") * rate * F.get("shares", F.lit(i))) for i in range(len(domains))]
    if not domains:
        return F.lit(max(1.0, least))
    held = [x or 0.0 for x in groups.agg(*expected(F.lit(1.0))).first()]
    asked = {i: weights[d] for i, d in enumerate(domains) if weights.get(d, 0) > 0 and held[i] > 0}
    if not asked:
        return F.lit(max(1.0, least))
    parts = sum(asked.values())
    total = total or max(held[i] * parts / w for i, w in asked.items())
    targets = [total * asked[i] / parts if i in asked else held[i] for i in range(len(domains))]
    steps: list[list[float]] = []
    while len(steps) < rounds:
        now = groups.agg(*expected(_rate(F.col("shares"), steps, least))).first()
        step = [(x - t) / h if h else 0.0 for x, t, h in zip(now, targets, held)]
        if steps and max(abs(a - b) for a, b in zip(step, steps[-1])) < tolerance or max(map(abs, step)) < tolerance:
            break
        steps.append(step)
    return _rate(F.col("shares"), steps, least)


def document_rates(docs: DataFrame, model: DomainModel, weights: dict[str, float], least: float = 0.0, total: float | None = None) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text) should be used.

    Returns doc_id, text_key, copies, tokens, shares (one per domain of the
    model) and rate: one row for each distinct pair of doc_id and text, which
    the docs hold ``copies`` times. A null text counts as empty. An empty table
    gives no rows."""
    shares = keep(domain_shares(docs, model), "document-shares")
    return shares.withColumn("rate", fit_rates(shares, model.domains, weights, least, total))


def mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as its rate says.

    A fraction of a use becomes a whole one for that share of the documents,
    chosen by a hash of doc_id and text. Columns stay as they are."""
    drawn = F.pmod(F.xxhash64("text_key"), F.lit(1 << 30)) / (1 << 30)
    uses = rates.select("text_key", F.floor(F.col("rate") + drawn).cast("int").alias("uses"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("text_key"))
    times = F.explode(F.sequence(F.lit(1), "uses"))
    return rows.join(uses.where("uses > 0"), "text_key").select("row", times.alias("time")).select("row.*")
