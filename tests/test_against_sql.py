"""Each job against its plain SQL statement, run by DuckDB on the same tables.

Rows are compared as multisets; where a job promises an order, as sequences.
Money is compared to six decimal places, which is exact for the sums the jobs
return.
"""

from __future__ import annotations

import pytest

from tallystar import jobs, sql
from tests.conftest import as_multiset, as_sequence, duck_views, tables_dir

ORDERED = {"revenue_by_genre", "revenue_by_media_type", "top_artists", "top_users", "top_tracks", "revenue_by_country", "revenue_by_month_country", "monthly_track_revenue"}
JOBS = [n for n in sql.available() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return tables_dir(data_root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, folder, name):
    expected = duck_views(folder).execute(sql.statement(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    if name in ORDERED:
        assert as_sequence(got) == as_sequence(expected)
    else:
        assert as_multiset(got) == as_multiset(expected)


def test_every_statement_expands(data_root):
    con = duck_views(tables_dir(data_root, "sf0.001"))
    for name in sql.available():
        assert "{" not in sql.statement(name).replace("{4}", "").replace("{2}", ""), name
        con.execute(f"EXPLAIN {sql.statement(name)}")
