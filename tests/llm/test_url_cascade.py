"""Few rules over many URLs, and odd rows."""

from __future__ import annotations

from borrowlens.llm.url_cascade import filter_words, judge_urls


def test_the_limit_counts_rules_not_urls(spark):
    urls = spark.range(300_000).selectExpr("concat('http://h', id, '.example.org/a') AS url")
    rules = [("block", f"h{i}.example.org", "/") for i in range(10)]
    assert judge_urls(urls, rules, most_keys=10).where("verdict = 'block'").count() == 10
    assert filter_words(10**6, 10**12) * 64 < 60 * 10**6


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, "no address", "own"), (4, "x://B.com", "own"), (4, "x://B.com", "own"), (None, "x://a.b.com/p" + "q" * 100_000, "own")]
    urls = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = judge_urls(urls, [("block", "b.com", "/")])
    assert got.columns == ["page_id", "url", "verdict", "host", "path", "rule"]
    assert sorted((r.page_id or 0, r.host, r.verdict) for r in got.collect()) == [(0, "a.b.com", "block"), (1, "", "allow"), (2, "", "allow"), (3, "", "allow"), (4, "b.com", "allow"), (4, "b.com", "allow")]
    assert judge_urls(urls.limit(0), [("block", "b.com", "/")]).count() == judge_urls(urls.limit(0), []).count() == 0
