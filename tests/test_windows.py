"""Window jobs against their reference SQL and against the small hand-checked click file."""

from __future__ import annotations

import pytest

from tidemark.plans import windows as W
from tests.oracle import assert_same_rows

CASES = [
    (W.sliding_url_view_count, W.SLIDING_URL_VIEW_COUNT_SQL),
    (W.sliding_top_urls, W.SLIDING_TOP_URLS_SQL),
    (W.sliding_url_ranking, W.SLIDING_URL_RANKING_SQL),
    (W.tumble_url_pv_timer, W.TUMBLE_URL_PV_SQL),
    (W.tumble_user_count, W.TUMBLE_USER_COUNT_SQL),
    (W.sliding_user_count, W.SLIDING_USER_COUNT_SQL),
    (W.cumulate_user_count, W.CUMULATE_USER_COUNT_SQL),
    (W.tumble_unique_visitors, W.TUMBLE_UNIQUE_VISITORS_SQL),
    (W.sliding_pv_per_uv, W.SLIDING_PV_PER_UV_SQL),
    (W.session_user_count, W.SESSION_USER_COUNT_SQL),
    (W.window_url_set_aggregate, W.WINDOW_URL_SET_AGGREGATE_SQL),
    (W.window_process_summary, W.WINDOW_PROCESS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_window_job_matches_sql(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0


def test_clicks_are_not_repeated_to_count_visitors(spark, small_dir, capsys):
    W.sliding_pv_per_uv(spark, small_dir).explain()
    assert "Expand" not in capsys.readouterr().out
    W.sliding_user_count(spark, small_dir).explain()
    assert "Expand" in capsys.readouterr().out  # how the plan shows rows that are repeated per window
