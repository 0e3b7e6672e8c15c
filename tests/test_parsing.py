"""Tests for number, timestamp and JSON parsing. All inputs are synthetic; many are deliberately malformed."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from sensorlake.functions import documents
from sensorlake.functions.parsing import (
    is_overflow_or_non_finite,
    parse_number,
    parse_timestamp,
)
from sensorlake.schemas import MEASURE
from tests.builders import time, values


def parse_texts(make, texts, column):
    return dict(
        values(
            make.frame("text string", [(text,) for text in texts]).select(
                "text", column.alias("value")
            )
        )
    )


def parse_responses(make, bodies, parse):
    responses = make.frame("status int, body string", [(200, body) for body in bodies])
    return values(responses.select(parse("status", "body").alias("value")), "value")


def test_numbers_are_trimmed_and_rounded_half_away_from_zero(make):
    expected = {
        "23.5": "23.5",
        " \t1.5\r\n": "1.5",
        "+1.E3": "1000",
        "-.5": "-0.5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999999999": "0",
        "999999999999.9999994": "999999999999.999999",
        "1e+011": "100000000000",
        "0e999": "0",
        "1e-99999999999": "0",
        "0" * 60 + "7": "7",
    }
    result = parse_texts(make, expected, parse_number(col("text"), MEASURE))
    assert result == {text: Decimal(number) for text, number in expected.items()}


def test_invalid_numbers_parse_to_null_and_only_overflow_or_non_finite_are_flagged(
    make,
):
    malformed = [
        "",
        " ",
        "n/a",
        "61F",
        "2.5d",
        "4,25",
        "0x2A",
        "1_000",
        "--",
        ".",
        "1e",
        "٤٢",
        "1\xa0",
        "1\x85",
        "\x001",
    ]
    overflow_or_non_finite = [
        "1e12",
        "999999999999.9999995",
        "-1e99999999999",
        "nan",
        " -Infinity ",
        "+INF",
    ]
    number = parse_number(col("text"), MEASURE)
    result = parse_texts(
        make,
        malformed + overflow_or_non_finite,
        struct(number, is_overflow_or_non_finite(col("text"), number)),
    )
    assert result == dict.fromkeys(malformed, (None, False)) | dict.fromkeys(
        overflow_or_non_finite, (None, True)
    )


def parse_decimal(text):
    text = text.strip(" \t\n\v\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= Decimal("999999999999.9999995"):
        return None
    return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text("0159.eE+- \nxd", max_size=9), min_size=60, max_size=100))
def test_parse_number_matches_python_decimal_on_random_strings(make, texts):
    assert parse_texts(make, texts, parse_number(col("text"), MEASURE)) == {
        text: parse_decimal(text) for text in texts
    }


def test_timestamps_are_converted_to_utc(make):
    expected = {
        "2025-03-09T02:30:00Z": "2025-03-09 02:30",
        "2025-03-09T02:30:00": "2025-03-09 02:30",
        "2025-03-01T01:00:00.5+05:30": "2025-02-28 19:30:00.5",
        "2024-02-29T23:59:59.123456-00:01": "2024-03-01 00:00:59.123456",
        "2025-01-01T00:00:00+23:59": "2024-12-31 00:01",
    }
    assert parse_texts(make, expected, parse_timestamp(col("text"))) == {
        text: time(utc) for text, utc in expected.items()
    }


def test_invalid_or_incomplete_timestamps_parse_to_null(make):
    texts = [
        "",
        "now",
        "2025-03-12",
        "2025-03-12 10:00:00",
        " 2025-03-12T10:00:00Z",
        "2025-03-12T10:00:00Z\n",
        "2025-02-29T10:00:00Z",
        "2025-03-12T24:00:00Z",
        "2025-03-12T10:00:60Z",
        "2025-03-12T10:00:00.Z",
        "2025-03-12T10:00:00.1234567Z",
        "2025-03-12T10:00:00+0200",
        "2025-03-12T10:00:00+02:60",
        "0000-01-01T00:00:00Z",
        "9999-12-31T23:00:00-02:00",
    ]
    assert parse_texts(make, texts, parse_timestamp(col("text"))) == dict.fromkeys(
        texts
    )


@pytest.mark.parametrize(
    "parse", [documents.parse_info, documents.parse_entry, documents.parse_feed]
)
def test_body_must_be_a_single_well_formed_non_empty_json_object(make, parse):
    valid = [
        '{"other": 1}',
        ' \n{ "feeds": 5, "entry_id": "x", "name": null }\r\n',
        '{"a": 1, "a": 2}',
        '{"a": 1.5e3}',
    ]
    empty_or_non_object = [None, "", "-1", "{}", "{ }", "null", '[{"a": 1}]', "<html>"]
    truncated = [
        '{"a": 1',
        '{"feeds": [{"a": 1}',
        '{"feeds": [1, {]}',
        '{"a": {"b": [1',
    ]
    trailing_content = ['{"a": 1} x', '{"a": 1}}', '{"a": 1}]}', '{"a": 1},{"b": 2}']
    non_standard = [
        '{"a": 1,}',
        "{'a': 1}",
        "{\"a\": 'x'}",
        '{"a": NaN}',
        '{"a": 01.5}',
        '{"a": 1.5, 2.5: 1}',
        '{"a": "x\ny"}',
    ]
    invalid = [
        *empty_or_non_object,
        *truncated,
        *trailing_content,
        *non_standard,
        '{"feeds": [{"entry_id": 1x}]}',
    ]
    assert [
        body
        for body, parsed in zip(
            valid + invalid, parse_responses(make, valid + invalid, parse)
        )
        if parsed is not None
    ] == valid


def test_request_errors_are_classified_by_first_failure(make):
    body = '{"a": 1}'
    responses = make.frame(
        "status int, body string", [(None, body), (429, body), (200, None), (200, body)]
    )
    errors = responses.select(
        documents.classify_request_error(
            "status", documents.is_good("status", "body")
        ).alias("error")
    )
    assert values(errors, "error") == ["no_response", "http_error", "bad_body", None]


def test_unquoted_json_values_preserve_original_text(make):
    texts = ("1.50", "123456789012.123456", "-1E3", "true", "7")
    fields = ", ".join(
        f'"field{number}": {text}' for number, text in enumerate(texts, 1)
    )
    (entry,) = parse_responses(
        make, ['{"status": "a\\": 1.50,", ' + fields + "}"], documents.parse_entry
    )
    assert (entry[2:7], entry.status) == (texts, 'a": 1.50,')


def test_type_mismatches_in_elements_and_ids_do_not_affect_other_values(make):
    ids = [1, "2", 3.0, 2**63, {"id": 5}, -(2**63)]
    elements = [
        *({"entry_id": entry_id, "status": "kept"} for entry_id in ids),
        7,
        None,
        [8],
        "text",
        {"entry_id": 9},
    ]
    (feed,) = parse_responses(
        make, [json.dumps({"feeds": elements})], documents.parse_feed
    )
    assert [entry and entry.entry_id for entry in feed.feeds] == [
        1,
        None,
        None,
        None,
        None,
        -(2**63),
        *[None] * 4,
        9,
    ]
    assert [entry.status for entry in feed.feeds[: len(ids)]] == ["kept"] * len(ids)


def test_feed_without_an_array_has_no_entries(make):
    bodies = [
        '{"channel": {}}',
        '{"feeds": null}',
        '{"feeds": {"entry_id": 1}}',
        '{"feeds": "none"}',
    ]
    assert [
        feed.feeds for feed in parse_responses(make, bodies, documents.parse_feed)
    ] == [None] * len(bodies)
