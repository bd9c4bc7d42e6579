"""Test column expressions against hand-computed expected values."""

import math
import sys

import pytest
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions import numbers, periods, text
from tallyhouse.session import create_small_dataframe


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that asserts an expression maps each input to its expected output."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(expression, cases: dict, input_type: str = "string") -> None:
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        results = [
            result for (result,) in df.select(expression(col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_codes_are_padded_but_never_truncated_or_trimmed(check):
    cases = {"1": "01", "2A": "2A", "971": "971", " ": "0 ", "": "00", None: None}
    check(lambda code: text.pad_code(code, 2), cases)


def test_whitespace_matches_unicode_property():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == whitespace - separators


def test_strips_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}de la{text.WHITE_SPACE}"
    check(text.strip_space, {padded: "de la", "à": "à", "\t": "", None: None})


def test_identity_key_preserves_field_positions(check):
    def build_key(name):
        return text.identity_key([name, lit("Élodie"), lit(None).cast("string")])

    check(
        build_key, {"\tROUX ": "roux|élodie|", "ŒUF": "œuf|élodie|", None: "|élodie|"}
    )


def test_display_label_falls_back_to_the_name(check):
    check(
        lambda name: text.display_label(name, {"a": "First"}), {"a": "First", "b": "b"}
    )
    check(lambda name: text.display_label(name, {}), {"a": "a"})


def test_non_finite_numbers_become_null(check):
    cases = {
        1.5: 1.5,
        0.0: 0.0,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    check(numbers.finite_or_null, cases, "double")


def test_counts_are_truncated_and_invalid_values_become_zero(check):
    numeric_cases = {
        "12": 12,
        "\t12.7 ": 12,
        "-3.9": -3,
        "1e3": 1000,
        "+.5E1": 5,
        "7.": 7,
        "9e-1": 0,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": 0,
        "1e999": 0,
    }
    invalid_cases = dict.fromkeys(
        ["1 234", "12,5", "12d", "0x10", "NaN", "Infinity", "٣", ".", "", None], 0
    )
    check(numbers.lenient_count, numeric_cases | boundary_cases | invalid_cases)


def test_election_ids_are_validated(check):
    valid_ids = [
        "2022_legi_t2",
        "2018_munp",
        "2022",
        "2022x_a_t",
        "2022_a_1t2_x",
        "2022_a_123456789",
    ]
    invalid_ids = [
        "",
        "202_a",
        " 2022_a",
        "2022_a_T1",
        "2022_a_tour1",
        "2022_a_1\n",
        "2022_a_1234567890",
    ]
    check(
        periods.is_election_id,
        dict.fromkeys(valid_ids, True) | dict.fromkeys(invalid_ids, False),
    )


def test_election_ids_are_parsed(check):
    cases = {
        "2022_legi_t2": (2022, "legi", 2),
        "2018_munp": (2018, "munp", None),
        "2022x": (2022, "", None),
        "2022_a_t": (2022, "a", None),
        "junk_a_b": (None, "a", None),
    }
    check(lambda value: struct(*periods.parse_election_id(value).values()), cases)


def test_quarters_are_validated_and_parsed(check):
    check(
        periods.is_quarter,
        {"2021-T7": True, "2021-Q4": False, "2021-t4": False, "2021": False},
    )
    check(
        lambda value: struct(*periods.parse_quarter(value).values()),
        {" 2021-T4\t": (2021, 4)},
    )
