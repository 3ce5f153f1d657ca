"""Every report with reference SQL returns the same rows as that SQL run in DuckDB.

Runs on the smallest data folder under TEST_DATA_DIR.
"""

import pytest

from cardwatch.plans import files, files_sql, operators, quality, quality_sql, streams, streams_sql, text, text_sql, travel, travel_sql
from tests.helpers import duck, same_as_sql

CASES = [
    (travel.impossible_travel_report, travel_sql.IMPOSSIBLE_TRAVEL_SQL),
    (travel.score_pairs_report, travel_sql.SCORE_PAIRS_SQL),
    (travel.filter_suspicious_pairs_report, travel_sql.FILTER_SUSPICIOUS_PAIRS_SQL),
    (travel.enrich_with_atm_report, travel_sql.ENRICH_WITH_ATM_SQL),
    (travel.group_by_card_report, travel_sql.GROUP_BY_CARD_SQL),
    (travel.multi_transaction_cards_report, travel_sql.MULTI_TRANSACTION_CARDS_SQL),
    (travel.card_pair_load_report, travel_sql.CARD_PAIR_LOAD_SQL),
    (travel.alert_counts_by_limit_report, travel_sql.ALERT_COUNTS_BY_LIMIT_SQL),
    (travel.card_alert_summary_report, travel_sql.CARD_ALERT_SUMMARY_SQL),
    (travel.atm_route_alerts_report, travel_sql.ATM_ROUTE_ALERTS_SQL),
    (travel.atm_alert_involvement_report, travel_sql.ATM_ALERT_INVOLVEMENT_SQL),
    (travel.alert_route_daily_trend_report, travel_sql.ALERT_ROUTE_DAILY_TREND_SQL),
    (travel.card_alert_incidents_report, travel_sql.CARD_ALERT_INCIDENTS_SQL),
    (travel.atm_compromise_candidates_report, travel_sql.ATM_COMPROMISE_CANDIDATES_SQL),
    (travel.registry_update_alert_changes_report, travel_sql.REGISTRY_UPDATE_ALERT_CHANGES_SQL),
    (travel.top_speed_alerts_report, travel_sql.TOP_SPEED_ALERTS_SQL),
    (travel.same_minute_distant_pairs_report, travel_sql.SAME_MINUTE_DISTANT_PAIRS_SQL),
    (travel.unscorable_pairs_report, travel_sql.UNSCORABLE_PAIRS_SQL),
    (travel.daily_alert_counts_report, travel_sql.DAILY_ALERT_COUNTS_SQL),
    (travel.adjacent_pair_alerts_report, travel_sql.ADJACENT_PAIR_ALERTS_SQL),
    (travel.incremental_daily_alerts_report, travel_sql.INCREMENTAL_DAILY_ALERTS_SQL),
    (travel.alert_budget_limit_report, travel_sql.ALERT_BUDGET_LIMIT_SQL),
    (files.load_transactions_report, files_sql.LOAD_TRANSACTIONS_SQL),
    (files.load_transactions_lenient_report, files_sql.LOAD_TRANSACTIONS_LENIENT_SQL),
    (files.load_atms_report, files_sql.LOAD_ATMS_SQL),
    (files.validate_transaction_lines_report, files_sql.VALIDATE_TRANSACTION_LINES_SQL),
    (files.validate_atm_lines_report, files_sql.VALIDATE_ATM_LINES_SQL),
    (files.transaction_file_report_report, files_sql.TRANSACTION_FILE_REPORT_SQL),
    (files.file_delivery_lag_report, files_sql.FILE_DELIVERY_LAG_SQL),
    (quality.unknown_atm_transactions_report, quality_sql.UNKNOWN_ATM_TRANSACTIONS_SQL),
    (quality.conflicting_atm_records_report, quality_sql.CONFLICTING_ATM_RECORDS_SQL),
    (quality.duplicate_transactions_report, quality_sql.DUPLICATE_TRANSACTIONS_SQL),
    (quality.atm_coordinate_check_report, quality_sql.ATM_COORDINATE_CHECK_SQL),
    (quality.late_arrival_report_report, quality_sql.LATE_ARRIVAL_REPORT_SQL),
    (text.word_count_report, text_sql.WORD_COUNT_SQL),
    (text.frequent_words_report, text_sql.FREQUENT_WORDS_SQL),
    (text.char_count_report, text_sql.CHAR_COUNT_SQL),
    (text.frequent_word_chars_report, text_sql.FREQUENT_WORD_CHARS_SQL),
    (text.scan_text_lines_report, text_sql.SCAN_TEXT_LINES_SQL),
    (text.top_words_report, text_sql.TOP_WORDS_SQL),
    (text.word_count_by_file_report, text_sql.WORD_COUNT_BY_FILE_SQL),
    (streams.stream_impossible_travel_report, streams_sql.STREAM_IMPOSSIBLE_TRAVEL_SQL),
    (streams.stream_tumbling_impossible_travel_report, streams_sql.STREAM_TUMBLING_IMPOSSIBLE_TRAVEL_SQL),
    (streams.stream_event_time_impossible_travel_report, streams_sql.STREAM_EVENT_TIME_IMPOSSIBLE_TRAVEL_SQL),
    (streams.stream_first_alerts_report, streams_sql.STREAM_FIRST_ALERTS_SQL),
    (streams.stream_interval_pairs_report, streams_sql.STREAM_INTERVAL_PAIRS_SQL),
    (streams.stream_window_card_groups_report, streams_sql.STREAM_WINDOW_CARD_GROUPS_SQL),
    (streams.stream_window_alert_counts_report, streams_sql.STREAM_WINDOW_ALERT_COUNTS_SQL),
    (streams.stream_transactions_report, files_sql.STREAM_TRANSACTIONS_SQL),
    (streams.stream_files_impossible_travel_report, streams_sql.STREAM_FILES_IMPOSSIBLE_TRAVEL_SQL),
    (streams.stream_card_velocity_state_report, travel_sql.STREAM_CARD_VELOCITY_STATE_SQL),
    (operators.card_transaction_pairs_report, travel_sql.CARD_TRANSACTION_PAIRS_SQL),
    (operators.parse_transaction_time_report, files_sql.PARSE_TRANSACTION_TIME_SQL),
    (operators.tokenize_words_report, text_sql.TOKENIZE_WORDS_SQL),
    (operators.explode_chars_report, text_sql.EXPLODE_CHARS_SQL),
    (operators.stream_enrich_with_atm_report, travel_sql.ENRICH_WITH_ATM_SQL),
]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, small, report, sql):
    got, want, cols, want_cols = same_as_sql(report(spark, small), duck(small), sql)
    assert cols == want_cols
    assert got == want
