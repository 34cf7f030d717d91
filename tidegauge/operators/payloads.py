"""Decoding, validating and cleaning provider responses.

A response has ``run_id``, ``series``, ``http_status`` and a JSON ``body`` with a list of
*records* under ``observations``. Each response is validated within its own row, so nothing here
shuffles records.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import parse_date
from tidegauge.functions.numbers import parse_number
from tidegauge.operators.planning import prefilter_by_key, with_column_evaluated_once

RESPONSE_KEY = ["run_id", "series"]

# The provider's placeholder for a date that has no value.
MISSING_VALUE_MARKER = "."

_SENTINEL_TOKEN = secrets.token_hex(16)
_RECORD_SCHEMA = "STRUCT<date: STRING, value: STRING>"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one response per request. A response may be stored twice, but the duplicates are identical."""
    return responses.dropDuplicates(RESPONSE_KEY)


def join_responses(
    requests: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its response, prefiltering responses from other runs before the shuffle."""
    candidates = deduplicate_responses(prefilter_by_key(responses, requests, "run_id"))
    return requests.join(candidates.hint("merge"), RESPONSE_KEY, how)


def _parse_payload(observations_type: str) -> Column:
    """Parse the body as a struct; null unless it is a single JSON object whose list matches the given type.

    ``from_json`` ignores content after the first value and returns partial results for malformed input.
    To detect both, the body is parsed as the middle of a three-element array, between two random
    sentinels. Any extra content causes a syntax error, changes the array length or displaces a sentinel.
    """
    sentinel = f'{{"seal":"{_SENTINEL_TOKEN}"}}'
    schema = f"payload ARRAY<STRUCT<observations: {observations_type}, seal: STRING>>, corrupt STRING"
    envelope = f"""from_json('{{"payload":[{sentinel},' || body || ',{sentinel}]}}', '{schema}', {_STRICT_JSON_OPTIONS})"""
    has_sentinels = " AND ".join(
        f"get(read.payload, {i}).seal = '{_SENTINEL_TOKEN}'" for i in (0, 2)
    )
    is_valid = (
        f"read.corrupt IS NULL AND array_size(read.payload) = 3 AND {has_sentinels}"
    )
    return F.expr(
        f"transform(array({envelope}), read -> if({is_valid}, read.payload[1], NULL))[0]"
    )


def decode_records(responses: DataFrame) -> DataFrame:
    """Add ``records``, which is null unless the body is a well-formed object with an ``observations`` list."""
    records = _parse_payload(f"ARRAY<{_RECORD_SCHEMA}>")["observations"]
    # Parse lists containing non-object entries one element at a time; such entries get no date or value.
    fallback = F.transform(
        _parse_payload("ARRAY<STRING>")["observations"],
        lambda entry: F.from_json(entry, _RECORD_SCHEMA),
    )
    return with_column_evaluated_once(
        responses, "records", F.coalesce(records, fallback)
    )


def _explode_with_position(
    df: DataFrame, array_col: str, pos_col: str, item_col: str
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (array_col, "body")]
    return df.select(
        *other_cols, F.posexplode(array_col).alias(pos_col, item_col)
    ).withColumn(pos_col, F.col(pos_col) + 1)


def parse_observations(responses: DataFrame) -> DataFrame:
    """Return one row per record, with ``record_no`` in payload order, ``date_text`` and ``value_text``."""
    records = _explode_with_position(
        decode_records(responses), "records", "record_no", "record"
    )
    return records.withColumns(
        {"date_text": F.col("record.date"), "value_text": F.col("record.value")}
    ).drop("record")


def parse_typed_records(responses: DataFrame) -> DataFrame:
    """Return the records of HTTP 200 responses with ``obs_date`` and ``obs_value``, null if unparseable."""
    records = parse_observations(responses.filter("http_status = 200"))
    typed_fields = F.struct(
        parse_date(records["date_text"]).alias("obs_date"),
        parse_number(records["value_text"], padded=True).alias("obs_value"),
    )
    return records.select("*", F.inline(F.array(typed_fields)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``records`` and its ``status``, which names the first failed check or is ``ok``."""
    is_bad_record = f"entry.value IS NULL OR entry.date IS NULL AND entry.value != '{MISSING_VALUE_MARKER}'"
    status = (
        F.when(F.isnull("http_status"), "network_error")
        .when(F.expr("http_status != 200"), "http_error")
        .when(
            F.isnull("records"),
            F.when(F.isnull(_parse_payload("STRING")), "malformed").otherwise(
                "no_observations"
            ),
        )
        .when(F.expr(f"exists(records, entry -> {is_bad_record})"), "bad_record")
        .when(
            F.exists(
                "records",
                lambda record: F.isnotnull(parse_number(record["value"], padded=True)),
            ),
            "ok",
        )
        .otherwise("empty")
    )
    return decode_records(responses).withColumn("status", status)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``status`` (see ``classify_responses``), ``n_records`` and ``points``.

    For an HTTP 200 response with a record list, ``n_records`` counts its records and ``points`` holds
    those with a numeric value, as ``{d, v}`` structs. The date string is not validated.
    """

    def to_point(record: Column) -> Column:
        return F.struct(
            record["date"].alias("d"),
            parse_number(record["value"], padded=True).alias("v"),
        )

    records = F.expr("if(http_status = 200, records, NULL)")
    points = F.filter(
        F.transform(records, to_point), lambda point: F.isnotnull(point["v"])
    )
    classified = with_column_evaluated_once(
        classify_responses(responses), "points", points
    )
    return classified.withColumn("n_records", F.array_size(records)).drop("records")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that pass every check, with ``points`` in place of the body."""
    validated = validate_responses(responses.filter("http_status = 200"))
    return validated.filter("status = 'ok'").drop("body", "status", "n_records")


def clean_strict(responses: DataFrame) -> DataFrame:
    """Clean responses for the snapshot: ``point_no``, ``d`` and ``v`` per numeric record of a valid response.

    Missing-value markers and non-numeric values are dropped, but a single record without a date or
    value invalidates the whole response.
    """
    return (
        _explode_with_position(
            filter_valid_responses(responses), "points", "point_no", "point"
        )
        .select("*", "point.*")
        .drop("point")
    )


def coerce_responses(responses: DataFrame) -> DataFrame:
    """Parse responses leniently for the index, adding ``readings`` and the ``failure`` reason, if any.

    Records without a date or a numeric value are dropped. An unparseable date fails the response,
    and the first such string is reported in ``invalid_date``.
    """

    def to_reading(record: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("record_no"),
            record["date"].alias("date_text"),
            parse_date(record["date"]).alias("obs_date"),
            parse_number(record["value"], padded=True).alias("obs_value"),
        )

    readings = F.filter(
        F.transform("records", to_reading),
        lambda reading: F.isnotnull(reading["date_text"])
        & F.isnotnull(reading["obs_value"]),
    )
    invalid_date = F.get(
        F.filter("readings", lambda reading: F.isnull(reading["obs_date"])), 0
    )["date_text"]
    failure = (
        F.when(F.isnull("http_status"), "network_error")
        .when(F.expr("http_status >= 400"), "http_error")
        .when(F.isnull("records"), "malformed")
        .when(F.isnotnull("invalid_date"), "invalid_date")
    )
    decoded = with_column_evaluated_once(
        decode_records(responses), "readings", readings
    )
    return (
        decoded.withColumn("invalid_date", invalid_date)
        .withColumn("failure", failure)
        .drop("body", "records")
    )


def clean_coerce(coerced: DataFrame) -> DataFrame:
    """Explode the responses accepted by ``coerce_responses`` into ``record_no``, ``obs_date`` and ``obs_value``."""
    accepted = coerced.filter("failure IS NULL").select("*", F.inline("readings"))
    return accepted.drop("readings", "date_text", "invalid_date", "failure")
