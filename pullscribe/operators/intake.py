"""Parse raw JSON Lines into typed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.strict_json import get_integer, get_string, with_json_object
from pullscribe.functions.times import parse_request_time
from pullscribe.schemas import REQUEST_FIELDS


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into request fields. Invalid lines get nulls and a ``reject_reason``.

    The reason is the first that applies: ``blank``, ``malformed`` (not exactly one JSON object),
    ``bad_id`` (no 64-bit integer ``request_id``) or ``bad_time`` (no valid ``requested_at``).
    Values are not trimmed or defaulted, and unknown fields are ignored.
    """
    document = F.col("document")
    string_fields = ("repository", "ref", "body", "requested_at")
    reason = (
        F.when(F.col("raw_line").rlike(r"^[ \t]*+\z"), "blank")
        .when(document.isNull(), "malformed")
        .when(F.col("request_id").isNull(), "bad_id")
        .when(F.col("requested_at").isNull(), "bad_time")
    )
    is_accepted = F.col("reject_reason").isNull()
    return (
        with_json_object(lines, "raw_line", "document")
        .withColumn("request_id", get_integer(document, "$.request_id"))
        .withColumns(
            {name: get_string(document, f"$.{name}") for name in string_fields}
        )
        .withColumn("requested_at", parse_request_time(F.col("requested_at")))
        .withColumn("reject_reason", reason)
        .withColumns(
            {name: F.when(is_accepted, F.col(name)) for name in REQUEST_FIELDS.names}
        )
        .drop("document")
    )


def clear_accepted_raw_text(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for accepted lines, since keeping it would double the stored size."""
    is_rejected = F.col("reject_reason").isNotNull()
    return parsed.withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed requests with their source metadata."""
    return parsed.filter(F.col("reject_reason").isNull()).drop(
        "raw_line", "reject_reason"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source metadata, raw text and reject reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).drop(*REQUEST_FIELDS.names)
