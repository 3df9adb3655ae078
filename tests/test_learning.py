"""Tests for the ML models on holdout data and with empty or degenerate training sets."""

import math
import shutil
from datetime import date, datetime
from random import Random
from statistics import mean, median

import duckdb
import pytest

from forecourt.learning.customer_matches import learn_customer_matches
from forecourt.learning.lead_conversion import learn_lead_conversion
from forecourt.learning.registry import load_model
from forecourt.learning.sale_prices import learn_sale_prices
from tests.support import run_duckdb_query, to_records, rows, write_tables

PAST = datetime(2024, 1, 1)
RECENT = datetime(2025, 8, 1)


def roc_auc(scores_and_labels):
    positive_scores, negative_scores = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    return mean(
        (p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores
    )


def log_loss(scores_and_labels):
    return -mean(
        math.log(score if label else 1 - score) for score, label in scores_and_labels
    )


def test_matcher_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    def predict_scores(data_dir):
        return dict(
            rows(
                learn_customer_matches(spark, data_dir).select(
                    "review_id", "match_probability"
                )
            )
        )

    query = (
        "SELECT review_id, same_person FROM match_reviews WHERE same_person IS NOT NULL"
    )
    labels = dict(to_records(run_duckdb_query(sample_dir, query)))
    predictions = predict_scores(sample_dir)
    scores_and_labels = [
        (score, labels[review_id])
        for review_id, score in predictions.items()
        if review_id in labels
    ]
    assert len(scores_and_labels) > 100
    assert roc_auc(scores_and_labels) > 0.95
    assert mean((score >= 0.5) == label for score, label in scores_and_labels) > 0.93

    shutil.copy(f"{sample_dir}/raw_customers.parquet", tmp_path)
    duckdb.sql(f"""
        SELECT * REPLACE (
            customer_id_b AS customer_id_a, customer_id_a AS customer_id_b,
            if(reviewed_at >= DATE '2025-07-01', NOT same_person, same_person) AS same_person
        )
        FROM '{sample_dir}/match_reviews.parquet'
    """).write_parquet(f"{tmp_path}/match_reviews.parquet")
    assert predict_scores(str(tmp_path)) == pytest.approx(predictions)


def test_lead_model_beats_historical_conversion_rate_baseline(
    spark, sample_dir, tmp_path
):
    query = "SELECT DISTINCT lead_id, converted_flag, created_at >= DATE '2025-01-01' AS recent FROM raw_leads"
    leads = to_records(run_duckdb_query(sample_dir, query))
    predictions = rows(learn_lead_conversion(spark, sample_dir, str(tmp_path)))
    assert [lead_id for lead_id, *_ in predictions] == sorted(
        lead_id for lead_id, _, is_recent in leads if is_recent
    )

    labels = {
        lead_id: converted for lead_id, converted, _ in leads if converted is not None
    }
    scores_and_labels = [
        (score, labels[lead_id])
        for lead_id, _, score in predictions
        if lead_id in labels
    ]
    base_rate = mean(
        converted
        for _, converted, is_recent in leads
        if is_recent is False and converted is not None
    )
    assert roc_auc(scores_and_labels) > 0.7
    assert log_loss(scores_and_labels) < 0.95 * log_loss(
        [(base_rate, label) for _, label in scores_and_labels]
    )
    assert load_model(spark, str(tmp_path), "lead_conversion").stages


def test_price_model_beats_median_price_baseline(spark, sample_dir):
    query = "SELECT median(sale_price) FROM completed_sales WHERE sale_date < DATE '2025-01-01'"
    [(median_price,)] = to_records(run_duckdb_query(sample_dir, query))
    query = """
        SELECT transaction_id FROM raw_sales_transactions SEMI JOIN stg_vehicles USING (vehicle_id)
        WHERE sale_date >= DATE '2025-01-01' OR coalesce(sale_price, 0) <= 0
    """
    predictions = rows(learn_sale_prices(spark, sample_dir))
    assert [row[:1] for row in predictions] == sorted(
        to_records(run_duckdb_query(sample_dir, query))
    )
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    price_pairs = [
        (price, predicted) for _, price, predicted in predictions if (price or 0) > 0
    ]
    assert mean(abs(p - predicted) for p, predicted in price_pairs) < 0.35 * mean(
        abs(p - median_price) for p, _ in price_pairs
    )


def test_price_model_handles_high_cardinality_vehicle_models(spark, tmp_path):
    rng = Random(1)
    prices = [float(rng.randrange(5_000, 90_000)) for _ in range(3500)]
    sales = list(
        enumerate(
            (model, day.date())
            for day in (PAST, RECENT)
            for model in range(len(prices))
        )
    )
    data_dir = write_tables(
        tmp_path,
        raw_customers=[{"customer_id": 1}],
        raw_vehicles=[
            {"vehicle_id": i, "vin": f"V{i}", "model": f"model {model}"}
            for i, (model, _) in sales
        ],
        raw_sales_transactions=[
            (i, i, 1, 1, 1, day, prices[model], "", "", "completed")
            for i, (model, day) in sales
        ],
    )
    median_price = median(prices)
    predictions = rows(learn_sale_prices(spark, data_dir))
    assert mean(
        abs(price - predicted) for _, price, predicted in predictions
    ) < 0.1 * mean(abs(p - median_price) for p in prices)


def write_minimal_history(data_dir, *timestamps):
    """Write one minimal lead, match review and sale per timestamp, with a constant label in each table."""
    indexed_timestamps = list(enumerate(timestamps))
    return write_tables(
        data_dir,
        raw_customers=[{"customer_id": 1}],
        raw_vehicles=[{"vehicle_id": 1}],
        raw_leads=[
            {"lead_id": i, "created_at": ts, "converted_flag": False}
            for i, ts in indexed_timestamps
        ],
        match_reviews=[(i, 1, 1, ts, True) for i, ts in indexed_timestamps],
        raw_sales_transactions=[
            (i, 1, 1, 1, 1, date(ts.year, 1, 1), 9.0, "", "", "completed")
            for i, ts in indexed_timestamps
        ],
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_minimal_history(tmp_path, RECENT)
    assert rows(learn_customer_matches(spark, data_dir)) == [(0, 1, 1, 0.5, True)]
    assert rows(learn_lead_conversion(spark, data_dir)) == [(0, None, 0.5)]
    assert rows(learn_sale_prices(spark, data_dir)) == [(0, 9.0, None)]


def test_models_handle_single_training_example(spark, tmp_path):
    data_dir = write_minimal_history(tmp_path, PAST, RECENT)
    assert 0.5 < learn_customer_matches(spark, data_dir).first().match_probability <= 1
    assert (
        0 < learn_lead_conversion(spark, data_dir).first().conversion_probability < 0.5
    )
    assert learn_sale_prices(spark, data_dir).first().predicted_price == pytest.approx(
        9.0
    )
