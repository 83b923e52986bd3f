"""One-pass estimates stay within their stated bounds of exact answers computed by DuckDB."""

import pytest

from blogsift import catalog
from blogsift.reference_sql import kept
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


def test_distinct_terms_within_two_percent(spark, tables):
    path, con = tables
    exact = con.sql(f"SELECT count(DISTINCT name) FROM post_tokens WHERE {kept()}").fetchall()[0][0]
    est = catalog.approx_distinct_terms(spark, path).first()["n_terms"]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_urls_per_job_within_two_percent(spark, tables):
    path, con = tables
    exact = dict(con.sql("SELECT job_id, count(DISTINCT url) FROM blog_registry GROUP BY job_id").fetchall())
    est = {r["job_id"]: r["n_urls"] for r in catalog.approx_distinct_urls_per_job(spark, path).collect()}
    assert set(est) == set(exact)
    for job, n in exact.items():
        assert abs(est[job] - n) <= round(0.02 * n)


def test_top_terms_bounds(spark, tables):
    path, con = tables
    counts = {(n, t): c for n, t, c in con.sql("SELECT name, type, count(*) FROM post_tokens GROUP BY name, type").fetchall()}
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    rows = catalog.approx_top_terms(spark, path).collect()
    assert len(rows) <= 100 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    listed = {(r["name"], r["type"]): r["est_count"] for r in rows}
    for pair, est in listed.items():
        assert abs(est - counts[pair]) <= 0.001 * total
        assert counts[pair] >= c100 - 0.002 * total
    for pair, c in counts.items():
        if c > c100 + 0.002 * total:
            assert pair in listed
    ests = [r["est_count"] for r in rows]
    assert ests == sorted(ests, reverse=True)


def test_length_quantiles_rank_bounds(spark, tables):
    path, con = tables
    lengths = sorted(n for (n,) in con.sql(f"SELECT count(*) FROM post_tokens WHERE {kept()} GROUP BY url").fetchall())
    m = len(lengths)
    rows = {r["q"]: r["value"] for r in catalog.approx_post_length_quantiles(spark, path).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999]
    for q, v in rows.items():
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        target = q * m
        assert lo - 0.001 * m - 1 <= target <= hi + 0.001 * m + 1
