"""Test approximate aggregations against exact results."""

from __future__ import annotations

import math

import pytest

from shopgraph.analytics import queries
from shopgraph.definitions import expand_macros
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(expand_macros(query), data_dir))


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    aggregates_sql = "count(*), count(DISTINCT thread_id), count(DISTINCT work_order_id) FROM accepted"
    expected = run_exact_query(
        f"""SELECT 'day', occurred_at::DATE, {aggregates_sql} GROUP BY 2
        UNION ALL SELECT 'month', date_trunc('month', occurred_at)::DATE, {aggregates_sql} GROUP BY 2
        UNION ALL SELECT 'all', NULL, {aggregates_sql}""",
        data_dir,
    )
    estimated = collect_sorted_rows(queries.approx_active_threads(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.03, abs=1) for row in expected
    ]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    query = "SELECT from_type, to_type, count(*), list(seconds ORDER BY seconds) FROM links GROUP BY 1, 2"
    expected = run_exact_query(query, data_dir)
    estimated = collect_sorted_rows(
        queries.approx_transition_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for row, (*_, count, durations) in zip(estimated, expected):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(
    spark, data_dir, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    [(total,)] = run_exact_query("SELECT count(*) FROM accepted", data_dir)
    count_rows = run_exact_query(
        """SELECT field, key_value, count(*) FROM (SELECT *, segment_id AS product_segment_id FROM accepted)
        UNPIVOT (key_value FOR field IN (thread_id, work_order_id, product_segment_id, agent_id)) GROUP BY 1, 2""",
        data_dir,
    )
    exact_counts = {(field, key): count for field, key, count in count_rows}
    heavy_hitters = {
        (field, key): metrics
        for field, key, *metrics in collect_sorted_rows(
            queries.approx_busiest_keys(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= heavy_hitters.keys()
    for key, (estimate, reported_total) in heavy_hitters.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total
        assert reported_total == total
