"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
random = np.random.default_rng(4)
some = lambda n: "".join(random.choice(list("aB é-9\n漢cd "), n))
TEXTS = [None, "", " - ", "x" * 256, "x" * 257 + " y", "q" * 5000 + " " + "ab" * 700, "same words " * 20, *[some(150) for _ in range(300)]]
TARGET = [None, "a b c d", some(400), "same words"]


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_buckets_are_checksums_of_word_runs(longest):
    hashing = importance.Features(longest, 10_000).hashing()
    for text in TEXTS:
        words, buckets = hashing.buckets(text)
        assert words == len(runs(text, 1))
        assert buckets.tolist() == [zlib.crc32(run.encode()) % 10_000 for run in runs(text, longest)]


def test_ranks_match_a_plain_version(spark):
    rows = [*enumerate(TEXTS), (6, TEXTS[6]), (None, TEXTS[6])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, weight string")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    features = importance.Features(buckets=50)
    got = importance.resample(docs, target, 20, 2024, features).collect()
    buckets = lambda texts: Counter(zlib.crc32(run.encode()) % 50 for text in texts for run in runs(text, 1))
    own, wanted = buckets(t for _, t in rows), buckets(TARGET)
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (wanted.total() + 50))))
    want = []
    for doc_id, text in rows:
        gains = [gain(b) for b in buckets([text]).elements()]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        want.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(eligible[: 20 * len(eligible) // 100]):
        row[4] = place + 1
    plain = lambda rows: sorted(tuple(-1 if v is None else v for v in r) for r in rows)
    assert plain(got) == plain(want)


def test_ties_and_repeated_rows_get_ranks_of_their_own(spark):
    scored = spark.createDataFrame([(7, 5), (7, 5), (7, 5), (3, 5), (9, 1), (None, 5)], "doc_id long, score long")
    got = importance.draw(scored, F.lit(True), 60).collect()
    assert sorted((r.rank, r.doc_id) for r in got if r.rank) == [(1, 3), (2, 7), (3, 7)] and len(got) == 6


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty, 10, 1).count() == 0
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance.resample(docs, empty, 100, 1).first().rank == 1
