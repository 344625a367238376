"""Compare every query that has an exact expected result with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from karatline.jobs import sql as jobs_sql
from karatline.plans.answers import sql as answers_sql
from karatline.plans.market import sql as market_sql
from karatline.plans.quality import sql as quality_sql
from karatline.plans.retrieval import sql as retrieval_sql
from karatline.queries import discover_queries
from karatline.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

SQL = {
    "polls_to_snapshot": jobs_sql.SNAPSHOT_OF_POLLS,
    "recreate_tables": jobs_sql.TABLE_PARTITIONS,
    "query_live_tables": jobs_sql.SAVED_QUERY_SUMMARIES,
    "drain_topic_backlog": jobs_sql.BACKLOG_LOG,
    "export_saved_reports": jobs_sql.EXPORT_SUMMARY,
    "merge_messages_into_prices": jobs_sql.MERGED_PRICES,
    "incremental_spikes": jobs_sql.SPIKE_TABLE_CHANGES,
    "repair_analysis_table": jobs_sql.REPAIRED_ANALYSIS,
    "dedup_prices": jobs_sql.DEDUPLICATED_PRICES,
    "backfill_prices_from_polls": jobs_sql.BACKFILLED_PRICES,
    "session_report": jobs_sql.SESSION_FIGURES,
    "run_market_analysis": jobs_sql.ANALYSIS_RUN,
    "publish_poll_records": streaming_sql.PUBLISHED_RECORDS,
    "message_quarantine": streaming_sql.QUARANTINED_MESSAGES,
    "append_analysis_rows": streaming_sql.APPENDED_ANSWERS,
    "stream_dedup": streaming_sql.DISTINCT_RECORDS,
    "stream_price_bars": streaming_sql.LIVE_BARS,
    "stream_session_windows": streaming_sql.LIVE_SESSIONS,
    "stream_ratio": streaming_sql.LIVE_RATIOS,
    "stream_spikes": streaming_sql.SPIKE_ALERTS,
    "stream_silence_alerts": streaming_sql.SILENCE_ALERTS,
    "stream_spike_breadth": streaming_sql.SPIKE_BREADTH,
    "stream_market_snapshot": streaming_sql.LIVE_SNAPSHOT,
    "load_price_stream": streaming_sql.LOADED_PRICES,
    "market_snapshot": market_sql.MARKET_SNAPSHOT,
    "session_pct_change": market_sql.SESSION_CHANGES,
    "gate_new_data": market_sql.FRESHNESS_CHECK,
    "stale_series": market_sql.STALE_SERIES,
    "price_bars": market_sql.PRICE_BARS,
    "bar_rollups": market_sql.BAR_ROLLUPS,
    "filled_price_grid": market_sql.FILLED_PRICE_GRID,
    "rolling_volatility": market_sql.ROLLING_VOLATILITY,
    "smoothed_momentum": market_sql.SMOOTHED_MOMENTUM,
    "price_swings": market_sql.PRICE_SWINGS,
    "volatility_spikes": market_sql.VOLATILITY_SPIKES,
    "spike_causes": market_sql.SPIKE_CAUSES,
    "spike_episodes": market_sql.SPIKE_EPISODES,
    "spike_follow_through": market_sql.SPIKE_FOLLOW_THROUGH,
    "coordinated_spikes": market_sql.COORDINATED_SPIKES,
    "session_windows": market_sql.SESSION_WINDOWS,
    "half_session_momentum": market_sql.HALF_SESSION_MOMENTUM,
    "final_trend": market_sql.FINAL_TREND,
    "rolling_session_change": market_sql.ROLLING_SESSION_CHANGE,
    "ratio_trajectory": market_sql.RATIO_TRAJECTORY,
    "prices_in_gold": market_sql.PRICES_IN_GOLD,
    "gold_lead_lag": market_sql.GOLD_LEAD_LAG,
    "decoupled_series": market_sql.DECOUPLED_SERIES,
    "market_sentiment": market_sql.MARKET_SENTIMENT,
    "comovement_groups": market_sql.COMOVEMENT_GROUPS,
    "poll_failure_report": quality_sql.POLL_FAILURE_REPORT,
    "missing_metals_report": quality_sql.MISSING_METALS_REPORT,
    "poll_lineage": quality_sql.POLL_LINEAGE,
    "reconcile_topic_and_table": quality_sql.TOPIC_AND_TABLE_MISMATCHES,
    "out_of_order_messages": quality_sql.OUT_OF_ORDER_MESSAGES,
    "message_schema_drift": quality_sql.MESSAGE_SCHEMA_DRIFT,
    "price_table_quality": quality_sql.PRICE_TABLE_QUALITY,
    "bad_ticks": quality_sql.BAD_TICKS,
    "api_clock_repair": quality_sql.API_CLOCK_REPAIR,
    "frozen_quotes": quality_sql.FROZEN_QUOTES,
    "poll_gaps": quality_sql.POLL_GAPS,
    "replay_analysis_schedule": quality_sql.ANALYSIS_SCHEDULE,
    "latest_session": answers_sql.LATEST_SESSION,
    "momentum_tracker": answers_sql.MOMENTUM_TRACKER,
    "ratio_history": answers_sql.RATIO_HISTORY,
    "incomplete_sessions": answers_sql.INCOMPLETE_SESSIONS,
    "answer_audit": answers_sql.ANSWER_AUDIT,
    "sessions_wide": answers_sql.SESSIONS_WIDE,
    "verdict_history": answers_sql.VERDICT_HISTORY,
    "split_answers_anchored": answers_sql.ANCHORED_ANSWERS,
    "parser_disagreements": answers_sql.PARSER_DISAGREEMENTS,
    "answer_price_grounding": answers_sql.PRICE_GROUNDING,
    "trend_claim_check": answers_sql.TREND_CLAIM_CHECK,
    "momentum_claim_check": answers_sql.MOMENTUM_CLAIM_CHECK,
    "late_context_audit": answers_sql.LATE_CONTEXT_AUDIT,
    "vector_store_audit": retrieval_sql.VECTOR_STORE_AUDIT,
    "context_lines": retrieval_sql.CONTEXT_LINES,
    "retrieve_nearest_lines": retrieval_sql.NEAREST_LINES,
    "retrieve_per_run": retrieval_sql.NEAREST_LINES_PER_RUN,
    "retrieval_coverage": retrieval_sql.RETRIEVAL_COVERAGE,
    "build_prompts": retrieval_sql.SESSION_PROMPTS,
}

# Generated IDs, wall-clock timestamps and free text cannot be reproduced in SQL, but must be populated.
NONDETERMINISTIC_COLUMNS = {
    "load_price_stream": ("event_id", "processed_at"),
    "dedup_prices": ("record_id",),
    "backfill_prices_from_polls": ("event_id",),
    "session_report": ("answer",),
    "run_market_analysis": ("run_id", "run_at"),
}
UNIQUE_IDS = ("event_id", "record_id")

# Expected sort order of each report, as (column, descending).
SORT_ORDERS = {
    "latest_session": ("run_at", False),
    "momentum_tracker": ("run_at", True),
    "ratio_history": ("run_at", True),
    "incomplete_sessions": ("run_at", True),
    "market_snapshot": ("session_pct_change", True),
    "session_pct_change": ("ingestion_timestamp", False),
    "volatility_spikes": ("ingestion_timestamp", True),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Queries run concurrently because one small query leaves most cores idle."""
    queries = discover_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        dataset: request.getfixturevalue(dataset)
        for dataset in {case["dataset"] for case in cases}
    }
    # By default, AQE coalesces the small edge-case dataset into one partition, which would hide partitioning bugs.
    uncoalesced_spark = spark.newSession()
    uncoalesced_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uncoalesced_spark.conf.set("spark.sql.shuffle.partitions", "3")

    def run_query(name, dataset):
        return queries[name](
            uncoalesced_spark if dataset == "odd" else spark, data_dirs[dataset]
        ).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(request, results, name, dataset):
    result = results[name, dataset].result()
    ignored_columns = NONDETERMINISTIC_COLUMNS.get(name, ())

    assert_matches_sql(
        result, request.getfixturevalue(dataset), SQL[name], ignoring=ignored_columns
    )
    assert len(result) > 0 or dataset == "empty"
    for column in ignored_columns:
        assert all(result[column].to_pylist())
        assert len(result[column].unique()) == len(result) or column not in UNIQUE_IDS
    if name in SORT_ORDERS:
        column, descending = SORT_ORDERS[name]
        sorted_values = sorted(
            result[column].drop_null().to_pylist(), reverse=descending
        )
        assert (
            result[column].to_pylist()
            == sorted_values + [None] * result[column].null_count
        )
