import json
import math
import random
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.functions import numbers, text
from riskframe.functions.csv_text import csv_fields, csv_lines
from riskframe.functions.json_fields import integer_at, parse_json_object, string_at
from riskframe.operators.rows import create_local_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def apply(expression, values, data_type="string"):
        df = create_local_df(spark, ([value] for value in values), f"value {data_type}")
        results = df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        return dict(zip(values, results))

    return apply


def test_parse_number_rejects_invalid_formats(evaluate):
    valid = {
        ".25": 0.25,
        "+3": 3.0,
        "6.5e4": 65000.0,
        "\t7. ": 7.0,
        "-Infinity": -math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "0,5",
        "45%",
        "$9",
        "5d",
        "1F",
        "0x1p3",
        "inf",
        "1e",
        "\xa01",
        "٣",
    ]
    invalid += ["\x010.5", "0.5\x00", " 0.5\x1f "]
    assert evaluate(numbers.parse_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )
    assert math.isnan(evaluate(numbers.parse_number, ["NaN"])["NaN"])


def test_round_to_hundredths_matches_spark_round(evaluate):
    ties = [score / 100_000 * 100 for score in range(5, 100_000, 10)]
    values = [
        *ties,
        -0.0,
        1.005,
        *(random.Random(seed).uniform(0, 100) for seed in range(2000)),
    ]
    actual = evaluate(numbers.round_to_hundredths, values, "double")
    assert repr(actual) == repr(
        evaluate(lambda value: F.round(value, 2), values, "double")
    )


def test_percentages_cast_to_shortest_string_representation(evaluate):
    percentages = [hundredths / 100 for hundredths in range(10_001)]
    formatted = evaluate(lambda value: value.cast("string"), percentages, "double")
    assert all(result == repr(value) for value, result in formatted.items())


def test_truncate_to_int_returns_null_on_int32_overflow(evaluate):
    cases = {13.9: 13, -7.9: -7, 2**31 - 0.5: 2**31 - 1, 2.0**31: None, math.nan: None}
    assert evaluate(numbers.truncate_to_int, cases, "double") == cases


def test_labels_round_half_to_even(evaluate):
    percents = {57.0: "57.0%", 12.25: "12.2%", 12.75: "12.8%", 0.04: "0.0%", None: None}
    hours = {120.5: "120 h", 121.5: "122 h", -0.4: "0 h", 2e7: "20000000 h"}
    assert (
        evaluate(lambda v: numbers.format_measure_label(v, 1, "%"), percents, "double")
        == percents
    )
    assert (
        evaluate(lambda v: numbers.format_measure_label(v, 0, " h"), hours, "double")
        == hours
    )


def test_strip_handles_all_unicode_whitespace(evaluate):
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and not "\x1c" <= c < " "
    ]
    stripped = evaluate(text.strip, [f"{space}é {space}🦾{space}" for space in spaces])
    assert all(result == value.strip() for value, result in stripped.items())


def test_stripped_lines_splits_on_unicode_line_breaks(evaluate):
    cases = {"a\r\n b\x0bc\x0cd\x85e\u2028\xa0\u2029f\rg": list("abcdefg"), "": []}
    assert evaluate(text.stripped_lines, cases) == cases


def test_word_count_splits_on_any_whitespace(evaluate):
    cases = {" a\xa0b ": False, "a b\tc": True, "abc": False, "": False}
    assert evaluate(lambda value: text.exceeds_word_count(value, 2), cases) == cases


def test_json_parsing_requires_single_object_and_matching_types(evaluate):
    valid = {json.dumps({"a": 'é\n"'}): 'é\n"', ' {"a": "x", "a": "y"}\n': "y"}
    invalid = [
        '{"a": "x"} x',
        '{"a": "x"}}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        '{"a": 1}',
    ]
    invalid += [
        '{"a": "x"},"x":1',
        '{"a": "x"},{"complete":true}] junk',
        '{"a": "x"},{}',
    ]
    parsed = evaluate(
        lambda body: string_at(parse_json_object(body, "a"), "a"), [*valid, *invalid]
    )
    assert parsed == valid | dict.fromkeys(invalid)
    int_cases = {
        '{"a": 7}': 7,
        '{"a": "7"}': None,
        '{"a": 7.0}': None,
        '{"a": true}': None,
    }
    assert (
        evaluate(lambda body: integer_at(parse_json_object(body, "a"), "a"), int_cases)
        == int_cases
    )


def test_nested_json_strings_round_trip(evaluate):
    texts = ["", "_", "7", '{"b": 1}', 'à🦾"\\\n' * 9000]
    cases = {
        json.dumps({"a": [{"b": value}, 7]}, ensure_ascii=ensure_ascii): value
        for value in texts
        for ensure_ascii in (True, False)
    }
    parsed = evaluate(
        lambda body: string_at(parse_json_object(body, "a"), "a", 0, "b"), cases
    )
    assert parsed == cases


def test_csv_fields_handles_quoting(evaluate):
    cases = {
        ",a, b ,": ["", "a", " b ", ""],
        ',"a,b","","say \\"hi\\", go",c\\d': ["", "a,b", "", 'say "hi", go', "c\\d"],
        '5" nail,"open': ['5" nail', '"open'],
        '"' + '\\",' * 20_000 + '"': ['",' * 20_000],
    }
    assert evaluate(csv_fields, cases) == cases


def test_csv_lines_skips_bom_and_blank_lines(evaluate):
    cases = {"\ufeff\r\n  \na\r\n\t\nb": ["a", "\t", "b"], None: [], "": []}
    assert evaluate(csv_lines, cases) == cases
