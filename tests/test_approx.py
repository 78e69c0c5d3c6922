"""Sketch-based queries against exact answers computed the slow way."""

import math

from encore.plans import expected_sql, jobs
from helpers import duck_connection


def test_approx_distinct_tracks_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.listener_id, r.calendar_year, r.calendar_month): (r.plays, r.distinct_tracks)
           for r in jobs.approx_distinct_tracks_monthly(spark, root).collect()}
    exact = duck_connection(root).sql(expected_sql.CTE + """
        SELECT listener_id, CAST(year(played_at) AS INTEGER), CAST(month(played_at) AS INTEGER),
               count(*), count(DISTINCT track_id)
        FROM mp GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for listener, year, month, plays, distinct in exact:
        g_plays, g_distinct = got[(listener, year, month)]
        assert g_plays == plays
        assert abs(g_distinct - distinct) <= 0.05 * distinct


def test_approx_session_quartiles_are_real_sessions_near_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    minutes = {}
    for r in jobs.sessions_job(spark, root).collect():
        minutes.setdefault(r.listener_id, []).append(None if r.ms_played is None else r.ms_played / 60000.0)
    rows = jobs.approx_session_quartiles(spark, root).collect()
    assert {r.listener_id for r in rows} == set(minutes)
    for r in rows:
        assert r.sessions == len(minutes[r.listener_id])
        # Sessions whose plays all lack a duration count as sessions but carry no minutes.
        values = sorted(v for v in minutes[r.listener_id] if v is not None)
        n = len(values)
        if n == 0:
            assert (r.q1, r.median, r.q3) == (None, None, None)
            continue
        tolerance = n / 10_000 + 1
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert any(math.isclose(q, v, rel_tol=1e-9, abs_tol=1e-12) for v in values)
            below = sum(v < q - 1e-12 for v in values)
            at_or_below = sum(v <= q + 1e-12 for v in values)
            assert below - tolerance <= p * n <= at_or_below + tolerance
