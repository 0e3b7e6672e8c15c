"""Strict parsing of the web service's JSON responses with explicit schemas.

`status` and `body` are the names of the columns containing a response's HTTP status code and body.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from sensorlake.functions.evaluation import bind_value
from sensorlake.schemas import (
    ENTRY_DOCUMENT,
    FEED_DOCUMENT,
    BOOLEAN,
    INFO_DOCUMENT,
    STRING,
    build_struct,
)

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_OBJECT_START_PATTERN = r'\A\s*\{\s*"'
_UNQUOTED_FLOAT_PATTERN = r":\s*-?\d+[.eE][-+\deE]*\s*[,}]"
# Captures everything up to the next unquoted number with a decimal point or exponent, then the number itself.
_NEXT_UNQUOTED_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)


@cache
def parse_info(status: str, body: str) -> Column:
    """Parse a channel's metadata document, returning null for an invalid response.

    A response is valid if its status is 200 and its body is a single well-formed, non-empty JSON object.
    """
    return _parse_json_object(_quote_response_floats(status, body), INFO_DOCUMENT)


@cache
def parse_entry(status: str, body: str) -> Column:
    """Parse a single entry, returning null for an invalid response. An id that is not a JSON integer becomes null."""
    return when(
        is_good(status, body),
        from_json(
            _quote_response_floats(status, body), ENTRY_DOCUMENT, _STRICT_JSON_OPTIONS
        ),
    )


@cache
def parse_feed(status: str, body: str) -> Column:
    """Parse a feed document, returning null for an invalid response.

    Nearly all feeds match the schema and are parsed once. The rest fall back to per-entry parsing, so that an
    element of the wrong type doesn't invalidate the other entries.
    """

    def parse_element(element: Column, padded_element: Column) -> Column:
        return when(
            padded_element.rlike(r'\A\{["}]'),
            from_json(element, ENTRY_DOCUMENT, _STRICT_JSON_OPTIONS),
        )

    def parse_per_entry(raw_feed: Column) -> Column:
        elements = from_json(
            json_text, build_struct(feeds=ArrayType(STRING)), _STRICT_JSON_OPTIONS
        )["feeds"]
        # Objects and stringified objects look the same as text. Pad opening braces: only strings retain the space.
        padded_elements = from_json(
            replace(raw_feed["feeds"], lit("{"), lit("{ ")),
            ArrayType(STRING),
            _STRICT_JSON_OPTIONS,
        )
        return when(
            raw_feed.isNotNull(),
            struct(zip_with(elements, padded_elements, parse_element).alias("feeds")),
        )

    json_text = _quote_response_floats(status, body)
    raw_feed = _parse_json_object(json_text, build_struct(feeds=STRING))
    return coalesce(
        _parse_json_object(json_text, FEED_DOCUMENT),
        bind_value(raw_feed, parse_per_entry),
    )


@cache
def is_good(status: str, body: str) -> Column:
    """Check whether a response has status 200 and a single well-formed, non-empty JSON object as its body."""
    return _parse_json_object(
        _get_json_object_body(status, body), build_struct(id=STRING)
    ).isNotNull()


def classify_request_error(status: str, is_valid: Column) -> Column:
    """Return a request's failure reason, or null if its response is valid."""
    return (
        when(isnull(status), "no_response")
        .when(col(status) != HTTP_OK, "http_error")
        .when(~is_valid, "bad_body")
    )


def _get_json_object_body(status: str, body: str) -> Column:
    return when(
        (col(status) == HTTP_OK) & col(body).rlike(_JSON_OBJECT_START_PATTERN),
        col(body),
    )


def _quote_response_floats(status: str, body: str) -> Column:
    """Quote float literals in the body, since Spark would otherwise parse them as doubles and lose precision."""
    quoted = when(
        col(body).rlike(_UNQUOTED_FLOAT_PATTERN),
        regexp_replace(body, _NEXT_UNQUOTED_FLOAT_PATTERN, '$1"$2"'),
    )
    return when(_get_json_object_body(status, body).isNotNull(), coalesce(quoted, body))


def _parse_json_object(json_text: Column, schema: StructType) -> Column:
    """Parse `json_text`, returning null if it is malformed or doesn't match `schema`.

    `from_json` ignores anything after the first value. Wrapping it in an envelope makes trailing text a syntax error.
    """
    envelope_schema = build_struct(
        values=ArrayType(schema), closed=BOOLEAN, unreadable=STRING
    )
    parsed = from_json(
        concat(lit('{"values":['), json_text, lit('],"closed":true}')),
        envelope_schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(envelope: Column) -> Column:
        is_valid = (
            envelope["unreadable"].isNull()
            & envelope["closed"]
            & (size(envelope["values"]) == 1)
        )
        return when(is_valid, get(envelope["values"], 0))

    return bind_value(parsed, extract_single_value)
