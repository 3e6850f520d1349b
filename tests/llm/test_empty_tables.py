"""Every corpus job, and the whole pipeline, on tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallystar.llm import jobs
from tests.conftest import tables_dir

TABLES = ["documents", "labels", "pages", "embeddings", "benchmark"]
JOBS = [
    jobs.mixing_rates,
    jobs.nearest_vectors,
    jobs.near_duplicate_groups,
    jobs.secret_findings,
    jobs.packed_sequences,
    jobs.highest_scores,
    jobs.document_quality,
    jobs.document_languages,
    jobs.document_token_counts,
    jobs.url_verdicts,
    jobs.resampled_documents,
    jobs.token_round_trips,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table = spark.read.parquet(f"{tables_dir(data_root, 'sf0.001')}/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_give_no_rows(spark, folder, job):
    assert job(spark, folder).count() == 0
