"""Running, timer and lateness jobs against reference SQL, with wide and narrow buckets.

Narrow buckets force every per-key scan through its cross-bucket path, which must
give exactly the single-window answer.
"""

from __future__ import annotations

import pytest

from tidemark.plans import lateness as L
from tidemark.plans import running as R
from tidemark.plans import timers as T
from tests.oracle import assert_same_rows

CASES = [
    (R.running_user_pv, R.RUNNING_USER_PV_SQL),
    (R.user_count_changelog, R.USER_COUNT_CHANGELOG_SQL),
    (R.most_active_user, R.MOST_ACTIVE_USER_SQL),
    (R.user_group_count, R.USER_GROUP_COUNT_SQL),
    (R.every_fifth_avg_ts, R.EVERY_FIFTH_AVG_TS_SQL),
    (R.count_window_user, R.COUNT_WINDOW_USER_SQL),
    (R.moving_avg_ts, R.MOVING_AVG_TS_SQL),
    (R.idle_reset_visit_counter, R.IDLE_RESET_VISIT_COUNTER_SQL),
    (T.periodic_user_pv, T.PERIODIC_USER_PV_SQL),
    (T.event_time_timers, T.EVENT_TIME_TIMERS_SQL),
    (T.processing_time_followups, T.PROCESSING_TIME_FOLLOWUPS_SQL),
    (L.watermark_lag_audit, L.WATERMARK_LAG_AUDIT_SQL),
    (L.late_click_side_output, L.LATE_CLICK_SIDE_OUTPUT_SQL),
    (L.allowed_lateness_count, L.ALLOWED_LATENESS_COUNT_SQL),
    (L.watermarked_tumble_user_count, L.WATERMARKED_TUMBLE_USER_COUNT_SQL),
    (L.window_count_upsert_late, L.WINDOW_COUNT_UPSERT_LATE_SQL),
    (L.streaming_sliding_url_restart, L.STREAMING_SLIDING_URL_RESTART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0


NARROW = [
    (lambda s, d: R.running_user_pv(s, d, bucket_width=64), R.RUNNING_USER_PV_SQL),
    (lambda s, d: R.every_fifth_avg_ts(s, d, bucket_width=50), R.EVERY_FIFTH_AVG_TS_SQL),
    (lambda s, d: R.count_window_user(s, d, bucket_width=33), R.COUNT_WINDOW_USER_SQL),
    (lambda s, d: R.moving_avg_ts(s, d, bucket_rows=50), R.MOVING_AVG_TS_SQL),
    (lambda s, d: R.idle_reset_visit_counter(s, d, bucket_width=40), R.IDLE_RESET_VISIT_COUNTER_SQL),
]


@pytest.mark.parametrize("job,sql", NARROW, ids=[f"narrow{i}" for i in range(len(NARROW))])
def test_narrow_buckets_match_sql(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), sql, small_dir) > 0
