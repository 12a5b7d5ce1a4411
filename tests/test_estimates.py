"""Check the approximate reports against exact results computed in SQL."""

from math import ceil, floor

import pytest

from tests.support import rows, run_sql
from unstick.reports import estimates
from unstick.sources.tables_sql import IS_UNANSWERED, PENDING_REGISTRATIONS, TRACKING


@pytest.fixture(params=["empty", "odd_rows", "sample"])
def folder(request, empty_dir, odd_dir, data_dir):
    """Return the input directory. The largest sample has more tax numbers than the sketches hold, forcing approximation."""
    return {"empty": empty_dir, "odd_rows": odd_dir, "sample": data_dir / "sf0.1"}[
        request.param
    ]


def fetch_exact_rows(sql, input_dir):
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def test_lookback_distinct_counts_are_within_tolerance(spark, folder):
    expected = fetch_exact_rows(
        f"""
        WITH taken AS (
            SELECT request_date::DATE AS day, third_party_number AS number FROM {TRACKING}
            WHERE day IS NOT NULL AND number IS NOT NULL AND {IS_UNANSWERED}
        )
        SELECT days.day, count(*), count(DISTINCT number)
        FROM (SELECT DISTINCT day FROM taken) days JOIN taken ON taken.day BETWEEN days.day - 7 AND days.day
        GROUP BY ALL ORDER BY ALL
        """,
        folder,
    )
    actual = rows(estimates.approx_lookback_numbers(spark, folder))
    assert actual == [
        (day, count, pytest.approx(distinct_count, rel=0.05, abs=2))
        for day, count, distinct_count in expected
    ]


def test_answer_delay_percentiles_are_within_tolerance(spark, folder):
    expected = fetch_exact_rows(
        f"""
        SELECT subsystem_source, list(delay ORDER BY delay) FROM (
            SELECT subsystem_source, min(epoch_us(answered_at) - epoch_us(request_date)) // 1000000 AS delay
            FROM {TRACKING} JOIN bureau_answers USING (request_id) WHERE answered_at >= request_date
            GROUP BY request_id, request_date, subsystem_source
        ) GROUP BY ALL ORDER BY 1 NULLS FIRST
        """,
        folder,
    )
    actual = rows(estimates.approx_answer_delays(spark, folder))
    assert [row[:2] for row in actual] == [
        (sender, len(delays)) for sender, delays in expected
    ]
    for (_, count, *percentiles), (_, delays) in zip(actual, expected):
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count), count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]


def test_heavy_hitter_counts_are_within_tolerance(spark, folder):
    exact_counts = dict(
        fetch_exact_rows(
            f"SELECT third_party_number, count(*) FROM {TRACKING} GROUP BY ALL", folder
        )
    )
    total = sum(count for number, count in exact_counts.items() if number is not None)
    actual = rows(estimates.approx_heavy_numbers(spark, folder))
    assert {row[0] for row in actual} >= {
        number for number, count in exact_counts.items() if count >= total / 1000
    } - {None}
    for number, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[number] >= total / 2000
        assert abs(estimate - exact_counts[number]) <= total / 2000


def test_tax_number_overlap_is_within_tolerance(spark, folder):
    queries = {
        "customers": f"SELECT cnpj FROM {PENDING_REGISTRATIONS} WHERE entity_type = 'CLIENTE'",
        "establishments": f"SELECT cnpj FROM {PENDING_REGISTRATIONS} WHERE entity_type = 'ESTABELECIMENTO'",
        "unanswered": f"SELECT third_party_number FROM {TRACKING} WHERE {IS_UNANSWERED}",
    }
    exact_sets = {
        name: set(fetch_exact_rows(sql, folder)) - {(None,)}
        for name, sql in queries.items()
    }
    actual = rows(estimates.approx_number_overlap(spark, folder))
    expected_pairs = [
        ("customers", "establishments"),
        ("customers", "unanswered"),
        ("establishments", "unanswered"),
    ]
    assert [row[:2] for row in actual] == expected_pairs
    for set_a, set_b, union_estimate, intersection_estimate in actual:
        union_size = len(exact_sets[set_a] | exact_sets[set_b])
        intersection_size = len(exact_sets[set_a] & exact_sets[set_b])
        assert (union_estimate, intersection_estimate) == pytest.approx(
            (union_size, intersection_size), abs=max(0.03 * union_size, 2)
        )
        assert 0 <= intersection_estimate <= union_estimate
