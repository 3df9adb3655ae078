"""Test that sketch-based reports are within tolerance of the exact results."""

import math

import pytest

from forecourt.reports import profiling
from forecourt.reports.customers import approx_active_customers
from tests.support import run_duckdb_query, to_records, rows


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(records, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in records}


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_column_profile(spark, data_dir):
    query = """
        SELECT table_name, column_name, count(*) AS n, count(*) - count(value) AS nulls,
            count(*) FILTER (trim(value, ' ') = '') AS blanks, count(DISTINCT value) AS different
        FROM raw_cells
        GROUP BY ALL
    """
    exact = index_by_key(to_records(run_duckdb_query(data_dir, query)), 2)
    expected = {
        column: (*counts, approx_count(distinct_count))
        for column, (*counts, distinct_count) in exact.items()
    }
    assert (
        index_by_key(rows(profiling.approx_column_profile(spark, data_dir)), 2)
        == expected
    )


def test_placeholder_values(spark, data_dir):
    query = """
        SELECT table_name, column_name, value,
            sum(count(*)) OVER (PARTITION BY table_name, column_name)::BIGINT AS filled, count(*) AS n
        FROM raw_cells
        WHERE value IS NOT NULL
        GROUP BY table_name, column_name, value
    """
    exact = index_by_key(to_records(run_duckdb_query(data_dir, query)), 3)
    actual = index_by_key(rows(profiling.approx_placeholder_values(spark, data_dir)), 3)
    frequent_values = {
        (table, column, value)
        for (table, column, value), (non_null_count, count) in exact.items()
        if column in profiling.PLACEHOLDER_COLUMNS.get(table, ())
        and count >= 0.005 * non_null_count
    }
    assert frequent_values and frequent_values <= actual.keys()
    for value, (non_null_count, estimate) in actual.items():
        assert non_null_count == exact[value][0]
        assert exact[value][1] >= 0.004 * non_null_count
        assert abs(estimate - exact[value][1]) <= 0.001 * non_null_count


def test_amount_quantiles(spark, data_dir):
    query = "SELECT kind, dealership_id, list(price::DOUBLE ORDER BY price) FROM completed_activity GROUP BY ALL"
    exact = index_by_key(to_records(run_duckdb_query(data_dir, query)), 2)
    actual = index_by_key(rows(profiling.approx_amount_quantiles(spark, data_dir)), 2)
    assert actual.keys() == exact.keys()
    for group, (count, *estimates) in actual.items():
        (amounts,) = exact[group]
        assert count == len(amounts)
        for quantile, estimate in zip(
            profiling.QUANTILES.values(), estimates, strict=True
        ):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_active_customers(spark, data_dir):
    query = """
        SELECT DISTINCT dealership_id, date_trunc('month', day)::DATE AS first_day, count(*) OVER in_month AS n,
            count(DISTINCT customer_id) OVER in_month AS monthly, count(DISTINCT customer_id) OVER in_year AS yearly
        FROM completed_activity
        WHERE day IS NOT NULL AND dealership_id IS NOT NULL AND customer_id IS NOT NULL
        WINDOW in_month AS (PARTITION BY dealership_id, year(day), month(day)),
            in_year AS (PARTITION BY dealership_id ORDER BY 12 * year(day) + month(day) RANGE 11 PRECEDING)
    """
    exact = index_by_key(to_records(run_duckdb_query(data_dir, query)), 2)
    expected = {
        group: (count, approx_count(monthly), approx_count(yearly))
        for group, (count, monthly, yearly) in exact.items()
    }
    assert index_by_key(rows(approx_active_customers(spark, data_dir)), 2) == expected
