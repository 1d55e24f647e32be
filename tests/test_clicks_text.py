"""Click ETL and text jobs against reference SQL."""

from __future__ import annotations

import pytest

from tidemark.plans import clicks as C
from tidemark.plans import text as X
from tests.oracle import assert_same_rows

CASES = [
    (C.dedup_redelivered_clicks, C.DEDUP_REDELIVERED_CLICKS_SQL),
    (C.event_time_columns, C.EVENT_TIME_COLUMNS_SQL),
    (C.click_fanout, C.CLICK_FANOUT_SQL),
    (C.user_daily_activity, C.USER_DAILY_ACTIVITY_SQL),
    (C.click_session_summary, C.CLICK_SESSION_SUMMARY_SQL),
    (C.hourly_url_report, C.HOURLY_URL_REPORT_SQL),
    (C.entry_page_bounce_rate, C.ENTRY_PAGE_BOUNCE_RATE_SQL),
    (C.url_transition_counts, C.URL_TRANSITION_COUNTS_SQL),
    (C.click_csv_ingest, C.CLICK_CSV_INGEST_SQL),
    (C.click_sources_union, C.CLICK_SOURCES_UNION_SQL),
    (C.click_csv_filter_insert, C.CLICK_CSV_FILTER_INSERT_SQL),
    (X.tokenize_lines, X.TOKENIZE_LINES_SQL),
    (X.word_count_batch, X.WORD_COUNT_BATCH_SQL),
    (X.word_count_running, X.WORD_COUNT_RUNNING_SQL),
    (X.word_count_top_k, X.WORD_COUNT_TOP_K_SQL),
    (X.line_contains_filter, X.LINE_CONTAINS_FILTER_SQL),
    (X.number_side_output, X.NUMBER_SIDE_OUTPUT_SQL),
    (X.score_tsv_scan, X.SCORE_TSV_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)
