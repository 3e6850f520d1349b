"""Vector searches and address rules against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm import nearest, top_scores, url_rules, vector_grid


def vectors(spark, whole: bool):
    random = np.random.default_rng(5)
    made = random.integers(-500, 500, (600, 8)) if whole else random.standard_normal((600, 8))
    made[300:330] = made[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(1000, None), (1001, []), (1002, [None] * 8), (1003, [float("nan")] * 8)]
    table = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, vector array<double>")
    return made, table.withColumn("score", F.lit("other"))


def found(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return got


@pytest.mark.parametrize("rows_together", [10_000, 90])
def test_top_scores_are_exact(spark, rows_together):
    made, table = vectors(spark, whole=True)
    got = found(top_scores.top_scores(table, table.where("vec_id % 50 = 0"), k=10, rows_together=rows_together))
    assert set(got) == set(range(0, 600, 50)) | set()
    for q, hits in got.items():
        scores = made.astype(int) @ made[q].astype(int)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        assert hits == [(i, scores[i]) for i in order]


@pytest.mark.parametrize("rows_together", [10_000, 90])
def test_most_nearest_neighbours_are_found(spark, rows_together):
    made, table = vectors(spark, whole=False)
    got = found(nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10, rows_together=rows_together))
    right = 0
    for q, hits in got.items():
        away = np.sqrt(((made - made[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(600), away)) if i != q][:10]
        right += len(set(order) & {i for i, _ in hits})
        assert all(abs(away[i] - s) < 1e-9 for i, s in hits) and len(hits) == 10
    assert right >= 0.9 * 10 * len(got)
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0


@pytest.mark.parametrize("kind", ["nearest", "scores"])
def test_queries_skip_clusters_that_hold_no_answer(spark, kind):
    random = np.random.default_rng(3)
    # Forty clusters of fifty rows, each along an axis of its own direction.
    centres = np.vstack([np.eye(20), -np.eye(20)]) * 1000
    made = np.round(np.repeat(centres, 50, axis=0) + random.normal(0, 20, (2000, 20)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, vector array<double>")
    queries = table.where("vec_id % 100 = 7")
    if kind == "nearest":
        measure = nearest.measure(10, nearest.Hashing(), 1000.0)
        got = found(nearest.nearest_neighbours(table, queries, rows_together=100))
        costs = lambda q: np.sqrt(((made - made[q]) ** 2).sum(axis=1))
    else:
        measure = top_scores.measure(10)
        table, queries = (df.withColumn("vector", F.col("vector").cast("array<long>")) for df in (table, queries))
        got = found(top_scores.top_scores(table, queries, rows_together=100))
        costs = lambda q: -(made @ made[q])
    best = {q: [i for i in np.lexsort((np.arange(2000), costs(q))) if i != q][:10] for q in got}
    agree = sum(len(set(best[q]) & {i for i, _ in got[q]}) for q in got)
    assert len(got) == 20 and agree >= (200 if kind == "scores" else 180)
    rows, boxes = vector_grid.into_shards(table, measure, 100)
    homes = vector_grid.at_home(queries, boxes, measure)
    hits = spark.createDataFrame(
        [(q, i, float(s)) for q, answers in got.items() for i, s in answers], "query_id long, vec_id long, score double"
    )
    searched = homes.count() + vector_grid.further_shards(homes, hits, boxes, measure, 10).count()
    assert searched <= 0.2 * len(got) * rows.select("shard").distinct().count()


def test_the_longest_rule_wins(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "", "block"), (None, "/", "block")]
    urls = ["http://A.org/x/1", "http://a.org/x/y?z", "https://b.a.org", "http://c.a.org/é", "http://aa.org/x", "ftp://com/x", "a.org/x", "", None]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0]), (None, urls[0])], "page_id long, url string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    assert judged.count() == len(urls) + 2
    assert got[0] == got[None] == ("a.org/x", "block")
    assert [got[i] for i in range(1, 9)] == [
        ("a.org/x/y", "allow"), ("b.a.org", "block"), ("org/", "allow"), ("org/", "allow"), *[(None, "allow")] * 4
    ]


def test_random_addresses_match_a_plain_search(spark):
    random = np.random.default_rng(11)
    some = lambda choices, most: [str(c) for c in random.choice(choices, random.integers(0, most + 1))]
    host = lambda: ".".join(some(["a", "b", "ab"], 3) + ["org"])
    path = lambda: "".join(["/", *some(["x", "y", "/", "é"], 4)])
    rules = list({(host(), path()): str(random.choice(["allow", "block"])) for _ in range(60)}.items())
    pages = [(i, host(), path()) for i in range(1500)]
    judged = url_rules.judge_urls(
        spark.createDataFrame([(i, f"https://{h}{p}?q#f") for i, h, p in pages], "page_id long, url string"),
        spark.createDataFrame([(*place, verdict) for place, verdict in rules], "host string, path string, verdict string"),
    )
    got = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    for i, h, p in pages:
        fitting = [(len(rh + rp), len(rh), rh + rp, v) for (rh, rp), v in rules if f".{h}".endswith(f".{rh}") and p.startswith(rp)]
        assert got[i] == (max(fitting)[2:] if fitting else (None, "allow"))
