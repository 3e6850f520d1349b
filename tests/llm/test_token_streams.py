"""Streamed byte-pair tokens against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystar.llm import jobs, token_streams

random = np.random.default_rng(11)
some = lambda letters, n: "".join(random.choice(list(letters), n))
TEXTS = [
    None,
    "",
    " \n\t",
    "Größe ΑΣ ǅ İstanbul 𝒳 é naïve  café's we'll 12345 !!??",
    "<|endoftext|> aaaa<|endoftext|>aaaaaaaaaaaaaaaaaaaaa x<|startoftext|>",
    "e\U00010efè",
    "x" * 9000,
    "ab" * 5000 + "é" * 3000,
    some("etaoinshr", 30_000),
    some("etaoin shr\n", 250_000),
    " " * 200_000 + "\n" * 200_000,
    *[some("ab  \n'st.e12é́̀eAΣ漢字😀", 60) for _ in range(200)],
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_match_the_library(spark, name):
    definition = jobs.tokenizer(name)
    exact = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = token_streams.encode_and_decode(docs, definition).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        ids = exact.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, TEXTS[r.doc_id][:80]
        assert r.decoded == exact.decode(ids, skip_special_tokens=False)
    assert token_streams.encode_and_decode(docs.limit(0), definition).count() == 0
    ids = docs.select("doc_id", token_streams.encode(F.col("text"), definition, docs).alias("ids"))
    apart = ids.select("doc_id", "ids", token_streams.decode(F.col("ids"), definition, docs).alias("decoded"))
    assert sorted(apart.collect()) == sorted(got)


def test_lookahead_bounds_how_far_a_merge_reaches_back():
    assert token_streams.sufficient_lookahead([]) == 0
    assert token_streams.sufficient_lookahead([("a", "b")]) == 1
    # A following d takes c, so b stays for a.
    assert token_streams.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_tokens_wait_no_longer_than_the_lookahead(spark):
    transducer = token_streams.Transducer(jobs.tokenizer("word_bpe_49k.json"))
    parts = list(transducer.encode("thethethe" * 20_000))
    assert len(parts) > 10 and max(map(len, parts)) <= 4 * transducer.lookahead


def test_bytes_wait_for_the_rest_of_their_character():
    transducer = token_streams.Transducer(jobs.tokenizer("byte_bpe_50k.json"))
    ids = [i for part in transducer.encode("漢") for i in part]
    assert len(ids) > 1
    assert "".join(transducer.decode([i] for i in ids)) == "漢"
    assert "".join(transducer.decode(iter([ids[:1]]))) == "�"
