"""Approximate queries stay within their stated error bounds."""

import math

from mentionlens.plans import quality
from mentionlens.plans.reference_sql import statement
from tests.compare import duck_rows

REACH_SQL = """
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start,
       upper(trim(nfc_normalize(brand), ' ' || chr(160))) AS brand,
       count(*) AS mentions, count(DISTINCT author) AS authors, count(DISTINCT post_id) AS posts
FROM forum_posts WHERE brand IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
"""


def _close(approx, exact):
    if exact < 20:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


def test_brand_reach_within_bounds(spark, sf001):
    got = {(r["week_start"], r["brand"]): r for r in quality.run_approx_brand_reach(spark, sf001).collect()}
    _, exact = duck_rows(sf001, REACH_SQL)
    assert len(got) == len(exact)
    for week, brand, mentions, authors, posts in exact:
        r = got[(week, brand)]
        assert r["mentions"] == mentions
        assert _close(r["authors"], authors) and _close(r["posts"], posts)


def test_score_quartiles_within_rank_bounds(spark, sf001):
    got = {r["brand"]: r for r in quality.run_approx_score_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT brand, sentiment_score FROM (" + statement("event_fact") + ")")
    scores = {}
    for brand, s in rows:
        scores.setdefault(brand, []).append(s)
    for brand, values in scores.items():
        values.sort()
        n = len(values)
        r = got[brand]
        assert r["events"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            v = r[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (brand, name, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (brand, name, v, target, n)
