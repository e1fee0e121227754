"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the small table folders; the odd folder adds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from comparison import assert_same_rows
from eventlens.jobs import accounts, events, labelled, logs, loops, reference_sql, sensors, streams, topics, words

JOBS = {
    "json_log_decode": logs.json_log_decode,
    "json_log_quarantine": logs.json_log_quarantine,
    "log_reject_summary": logs.log_reject_summary,
    "keyed_grouping": logs.keyed_grouping,
    "tumbling_window_assign": logs.tumbling_window_assign,
    "event_time_assign": logs.event_time_assign,
    "partition_low_watermark": logs.partition_low_watermark,
    "partition_offset_progress": logs.partition_offset_progress,
    "log_dedup_landing": logs.log_dedup_landing,
    "log_window_activity": logs.log_window_activity,
    "closed_window_emit": logs.closed_window_emit,
    "late_drop": logs.late_drop,
    "log_late_rows": logs.log_late_rows,
    "log_late_summary": logs.log_late_summary,
    "log_window_key_count": logs.log_window_key_count,
    "log_surge_alerts": logs.log_surge_alerts,
    "log_client_sessions": logs.log_client_sessions,
    "log_window_audit": logs.log_window_audit,
    "log_window_allowed_lateness": logs.log_window_allowed_lateness,
    "log_window_activity_merge": logs.log_window_activity_merge,
    "log_peak_clients": logs.log_peak_clients,
    "log_breakin_alerts": logs.log_breakin_alerts,
    "log_payload_fields": logs.log_payload_fields,
    "log_window_corrections": logs.log_window_corrections,
    "kafka_log_ingest": streams.kafka_log_ingest,
    "collection_pair_sum": labelled.collection_pair_sum,
    "labelled_value_parse": labelled.labelled_value_parse,
    "odd_filter": labelled.odd_filter,
    "sign_split": loops.sign_split,
    "countdown_loop": loops.countdown_loop,
    "iterate_until": loops.iterate_until,
    "bounded_recirculate": loops.bounded_recirculate,
    "prefix_tag": words.prefix_tag,
    "poison_guard": words.poison_guard,
    "comma_tokenize": words.comma_tokenize,
    "running_word_count": words.running_word_count,
    "word_count_totals": words.word_count_totals,
    "documents_running_word_count": words.documents_running_word_count,
    "keyed_running_sum": accounts.keyed_running_sum,
    "count_window_average": accounts.count_window_average,
    "count_window_average_buffered": accounts.count_window_average_buffered,
    "count_window_pending": accounts.count_window_pending,
    "epoch_text_to_reading": sensors.epoch_text_to_reading,
    "bounded_delay_watermark": sensors.bounded_delay_watermark,
    "late_side_output": sensors.late_side_output,
    "sensor_late_readings": sensors.sensor_late_readings,
    "sensor_window_summary": sensors.sensor_window_summary,
    "sensor_list_window_summary": sensors.sensor_list_window_summary,
    "window_element_list": sensors.window_element_list,
    "events_log_window_activity": events.events_log_window_activity,
    "events_disordered_late_rows": events.events_disordered_late_rows,
    "kafka_text_ingest": topics.kafka_text_ingest,
    "kafka_text_prefix": streams.kafka_text_prefix,
    "bounded_table_replay": streams.bounded_table_replay,
    "foreach_sink": streams.foreach_sink,
    "labelled_odd_sink": streams.labelled_odd_sink,
    "keyed_running_sum_stream": streams.keyed_running_sum_stream,
    "count_window_average_stream": streams.count_window_average_stream,
    "log_window_activity_stream": streams.log_window_activity_stream,
}

SQL = {
    "keyed_running_sum_stream": reference_sql.KEYED_RUNNING_SUM_SQL,
    "count_window_average_stream": reference_sql.COUNT_WINDOW_AVERAGE_SQL,
    "log_window_activity_stream": reference_sql.LOG_WINDOW_ACTIVITY_SQL,
}


def _sql(name: str) -> str:
    return SQL.get(name) or getattr(reference_sql, f"{name.upper()}_SQL")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_sf0001(spark, sf0001, name):
    assert_same_rows(JOBS[name](spark, sf0001), sf0001, _sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_odd(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, _sql(name))


@pytest.mark.parametrize(
    "name", ["log_window_activity", "log_late_rows", "running_word_count", "keyed_running_sum", "sensor_window_summary"]
)
def test_job_matches_sql_sf001(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, _sql(name))


def test_documents_word_count_size(spark, sf001):
    assert words.documents_running_word_count(spark, sf001).count() == 23337


def test_events_fixture_counts(spark, sf001):
    assert events.events_log_window_activity(spark, sf001).count() == 5412
    assert events.events_disordered_late_rows(spark, sf001).count() == 839
