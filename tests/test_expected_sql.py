"""Every query with a SQL statement matches DuckDB over the same input tables."""

import os

import pytest

from encore.plans import build, expected_sql, jobs
from helpers import assert_same, duck_connection, duck_rows, spark_rows

QUERIES = {name: getattr(jobs, name) for name in expected_sql.QUERIES if hasattr(jobs, name)}
QUERIES["sessions"] = jobs.sessions_job
for _name in ("merge_feature_cache", "track_enrichment", "staging_load", "warehouse_build",
              "enriched_csv_round_trip", "enriched_json_round_trip", "deduplicated_history",
              "dashboard_totals"):
    QUERIES[_name] = getattr(build, _name)

ODD_SUBSET = ["music_plays", "unique_tracks", "flatten_features", "parsed_tags", "track_enrichment",
              "explode_tags", "track_final_genre", "dim_artist", "dim_album", "dim_track", "monthly_listening",
              "weekday_hour_minutes", "sessions", "top_artists_by_time", "year_in_review", "artist_genre_profile",
              "genre_share", "genre_bucket_trend", "skip_rate_by_artist", "monthly_discovery", "related_artists",
              "deduplicated_history", "dashboard_totals"]


def _check(spark, folder, name):
    df = QUERIES[name](spark, folder)
    skip = expected_sql.OPEN_ID_COLUMNS.get(name)
    cols = [c for c in df.columns if c != skip]
    con = duck_connection(folder)
    assert_same(spark_rows(df, cols), duck_rows(con, expected_sql.statement(name), cols), name)


def test_every_statement_has_a_query():
    assert set(expected_sql.QUERIES) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(expected_sql.QUERIES))
def test_matches_duckdb_smallest_scale(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_duckdb_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables in the test data folder")
    _check(spark, folder, name)
