"""Tests for each standardization step on hand-picked values. Phone numbers and emails are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from forecourt import rules
from forecourt.operators import standardize
from tests.support import create_df, settings

CASES = {
    "phones": (
        standardize.standardize_phones,
        {},
        {
            "(212) 555-0142": "2125550142",
            "+1 212.555.0142": "2125550142",
            "1125550142": "1125550142",
            "22125550142": "22125550142",
            "1 212 555 0142 x7": "121255501427",
            "٢١٢": "",
            "n/a": "",
        },
    ),
    "states": (
        standardize.standardize_states,
        {},
        {
            "new york ": "NY",
            "\u00a0tx\u3000": "TX",
            "Ohio": "OHIO",
            "texas\t": "TEXAS\t",
            "": "",
        },
    ),
    "other states": (
        standardize.standardize_states,
        {"mapping": {"Ohio": "OH"}},
        {"ohio": "OH", "Texas": "TEXAS"},
    ),
    "capitals": (
        standardize.capitalize_values,
        {},
        {" land ROVER ": "Land rover", "BMW": "Bmw", "éÉ": "Éé", "": ""},
    ),
    "names": (
        standardize.standardize_names,
        {"aliases": rules.MAKE_ALIASES},
        {"TOYATA": "Toyota", " toyata": "Toyata", "Tayota": "Tayota", "honda": "Honda"},
    ),
    "categories": (
        standardize.standardize_categories,
        {"fixes": rules.FINANCING_FIXES},
        {"Leasee ": "lease", "Lease ": "lease", "financing": "financing", " ": ""},
    ),
    "blank categories": (
        standardize.standardize_categories,
        {"blank_to_null": True},
        {"CLEAN": "clean", " ": None},
    ),
    "emails": (
        standardize.standardize_emails,
        {},
        {" A@Example.com ": "a@example.com", "": None, " ": ""},
    ),
    "part numbers": (
        standardize.standardize_part_numbers,
        {},
        {
            "xy0042": "XY-0042",
            "X-Y 42": "XY-42",
            "42-xy": "42XY",
            "x1-y2": "X1Y2",
            "xy1\n": "XY1\n",
        },
    ),
    "integers": (
        standardize.extract_integers,
        {},
        {"12,345 mi": 12345, "-12.5": 125, "0": 0, "": None},
    ),
    "dates": (
        standardize.standardize_dates,
        {},
        {
            "03/04/1990": date(1990, 3, 4),
            " 3/4/1990\u00a0": date(1990, 3, 4),
            "1990-3-4": date(1990, 3, 4),
            "02/30/1990": None,
            "3/4/90": None,
            "0000-01-01": None,
            "1990-03-04 10:00": None,
            "\t1990-03-04": None,
            "1990": None,
        },
    ),
    "other dates": (
        standardize.standardize_dates,
        {"formats": ["d.M.yyyy"]},
        {"18.07.1993": date(1993, 7, 18), "18x07x1993": None},
    ),
    "keys": (
        standardize.cast_optional_keys,
        {},
        {"17": 17, "007": 7, "9007199254740993": 9007199254740993, "": None},
    ),
    "timestamps": (
        standardize.try_cast_timestamps,
        {},
        {
            "2024-01-02 03:04:05.123456": datetime(2024, 1, 2, 3, 4, 5, 123456),
            "\t2024-01-02T03:04:05\n": datetime(2024, 1, 2, 3, 4, 5),
            "2024-01-02": datetime(2024, 1, 2),
            "2024-01-02 24:00:00": None,
            "2024-01-02 03:04:05Z": None,
            "2024-01-02 03:04": None,
            "2024": None,
            "": None,
        },
    ),
}


def texts(spark, *values):
    return create_df(
        spark, "typed string, value string", [(value, value) for value in values]
    )


@pytest.mark.parametrize("step, options, expected", CASES.values(), ids=CASES)
def test_step_standardizes_values_and_preserves_nulls(spark, step, options, expected):
    assert dict(step(texts(spark, None, *expected), "value", **options).collect()) == {
        None: None,
        **expected,
    }


def test_emails_are_validated_without_normalization(spark):
    malformed = [
        " a@example.com",
        "a@@example.com",
        "a@example",
        "@example.com",
        "a@example.com\n",
        "",
        None,
    ]
    flagged_df = standardize.flag_valid_emails(
        texts(spark, "a@example.com", *malformed), "value"
    ).drop("value")
    assert dict(flagged_df.collect()) == {
        "a@example.com": True,
        **dict.fromkeys(malformed, False),
    }


def test_age_uses_calendar_year_difference(spark):
    expected = {
        date(2010, 12, 31): True,
        date(2011, 1, 1): False,
        date(1926, 1, 1): True,
        date(1925, 12, 31): False,
        None: None,
    }
    birth_dates_df = create_df(
        spark, "born date", [(birth_date,) for birth_date in expected]
    )
    assert (
        dict(
            standardize.flag_plausible_ages(
                birth_dates_df, "born", date(2026, 1, 1)
            ).collect()
        )
        == expected
    )


def test_recomputed_amounts_are_exact_to_the_cent(spark):
    line_items_df = create_df(
        spark, "quantity int, price double", [(3, 0.1), (-2, -10.05), (None, 1.0)]
    )
    totals_df = standardize.recompute_amounts(
        line_items_df, "quantity", "price", "total"
    ).drop("price")
    assert dict(totals_df.collect()) == {3: 0.3, -2: 20.1, None: None}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "step, argument, value",
    [
        (standardize.extract_integers, "value", "unknown"),
        (standardize.extract_integers, "value", "99999999999 mi"),
        (standardize.cast_optional_keys, "value", "12.5"),
        (standardize.cast_temporal, {"value": "date"}, "soon"),
    ],
)
def test_strict_cast_error_includes_invalid_value(spark, ansi, step, argument, value):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match=f"value is.*{value}"
    ):
        step(texts(spark, value), argument).collect()


def test_incomplete_date_format_is_rejected(spark):
    with pytest.raises(ValueError, match="yyyy, M and d"):
        standardize.standardize_dates(texts(spark, "1/1990"), "value", ["M/yyyy"])
