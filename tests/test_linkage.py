"""Tests for unsupervised record linkage, evaluated against manual review labels."""

from statistics import mean

import pyarrow.parquet as pq

from forecourt.matching.linkage import (
    customer_match_weights,
    probabilistic_customer_linkage,
)
from forecourt.matching.profiles import CLOSE, DIFFERENT, NICKNAME, agreement
from forecourt.operators.pairs import generate_blocked_pairs
from tests.support import run_duckdb_query, create_df, to_records, rows, write_tables


def test_linkage_precision_and_recall_against_manual_reviews(spark, sample_dir):
    linked = rows(probabilistic_customer_linkage(spark, sample_dir))
    person_by_customer = {
        customer_id: person_id for customer_id, person_id, *_ in linked
    }
    query = "SELECT customer_id_a, customer_id_b, same_person FROM match_reviews WHERE same_person IS NOT NULL"
    outcomes = [
        (person_by_customer[a] == person_by_customer[b], actual)
        for a, b, actual in to_records(run_duckdb_query(sample_dir, query))
        if a in person_by_customer and b in person_by_customer
    ]
    assert mean(actual for predicted, actual in outcomes if predicted) > 0.93
    assert mean(predicted for predicted, actual in outcomes if actual) > 0.93


def test_each_record_belongs_to_one_cluster_identified_by_min_id(spark, tangled_dir):
    linked = rows(probabilistic_customer_linkage(spark, tangled_dir))
    assert [row[:1] for row in linked] == sorted(
        to_records(
            run_duckdb_query(tangled_dir, "SELECT customer_id FROM raw_customers")
        )
    )
    for _, person_id, record_count, probability in linked:
        members = [
            customer_id
            for customer_id, other_person_id, *_ in linked
            if other_person_id == person_id
        ]
        assert (min(members), len(members)) == (person_id, record_count)
        assert (probability is None) == (record_count == 1)


def test_linkage_returns_no_rows_for_empty_input(spark, tmp_path):
    assert rows(probabilistic_customer_linkage(spark, write_tables(tmp_path))) == []


def test_birth_date_has_higher_match_weight_than_address(spark, sample_dir):
    weights = {
        (field, level): weight
        for field, level, _, weight in rows(customer_match_weights(spark, sample_dir))
    }
    assert weights["date_of_birth", "equal"] > weights["address", "equal"] > 0
    assert weights["first_name", "different"] < 0


def test_linkage_is_correct_regardless_of_block_size(spark, sample_dir, tmp_path):
    # Synthetic data: three people with many records each, twins, and unrelated people sharing a placeholder phone.
    synthetic = [
        {
            "first_name": first,
            "last_name": last,
            "date_of_birth": f"19{year}-01-{year - 50}",
        }
        | {"email": f"{last}@example.com"}
        | {
            "phone": f"{year}{n * 7919 % 10**4:04}{n * 3571 % 10**4:04}",
            "address": f"{n * 104729:x} {last[::-1]}",
        }
        for first, last, year, count in [
            ("Ida", "Quell", 61, 21),
            ("Otto", "Brandt", 72, 51),
            ("Una", "Voss", 68, 5000),
        ]
        for n in range(count)
    ]
    household = {
        "last_name": "Lindqvist",
        "date_of_birth": "1990-05-05",
        "phone": "2125550199",
        "address": "9 Twin Lane",
    }
    twins = {"Mark": "ml@a.example", "Maya": "sun@b.test"}
    synthetic += [
        household | {"first_name": name, "email": email}
        for name, email in twins.items()
    ]
    existing = pq.read_table(f"{sample_dir}/raw_customers.parquet").to_pylist()
    synthetic += [
        {
            "first_name": existing[n]["first_name"],
            "last_name": f"{n * 2654435761:x}",
            "phone": "5550000000",
        }
        for n in range(300)
    ]
    first_id = max(customer["customer_id"] for customer in existing) + 1
    new_customers = [
        customer | {"customer_id": i} for i, customer in enumerate(synthetic, first_id)
    ]
    linked = rows(
        probabilistic_customer_linkage(
            spark, write_tables(tmp_path, raw_customers=existing + new_customers)
        )
    )
    assert [count for _, _, count, _ in linked[len(existing) :]] == [21] * 21 + [
        51
    ] * 51 + [5000] * 5000 + [1] * 302


def test_oversized_block_of_one_person_yields_linear_pair_count(spark):
    records_df = spark.range(5000).selectExpr(
        "id", "'voss' AS name", "'a@example.com' AS email", "string(id) AS phone"
    )
    assert (
        generate_blocked_pairs(records_df, "id", [["name"], ["email"]]).count() == 4999
    )


def test_first_name_agreement_compares_entire_name(spark):
    cases = [
        ("mark", "maya", DIFFERENT),
        ("mark", "mary", DIFFERENT),
        ("samuel", "sam", NICKNAME),
    ]
    cases += [("andy", "andrew", NICKNAME), ("andrew", "andrev", CLOSE)]
    names_df = create_df(
        spark, "first_name_a string, first_name_b string, expected int", cases
    )
    assert rows(names_df.withColumn("expected", agreement("first_name"))) == sorted(
        cases
    )
