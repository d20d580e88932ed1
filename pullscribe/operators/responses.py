"""Build and parse hosting service messages: post payloads, lookup responses and receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.strict_json import get_string, get_variant, with_json_object
from pullscribe.functions.times import parse_receipt_time


def build_post_payloads(comments: DataFrame) -> DataFrame:
    """Build a ``payload`` struct with the variables for each comment's post call."""
    payload = F.struct(F.col("subject_id").alias("subjectId"), "body")
    return comments.select("request_id", payload.alias("payload"))


def build_receipt_struct() -> Column:
    """Build the nested receipt struct that the service returns for a posted comment."""
    node = F.struct(F.col("created_at").alias("createdAt"), "body")
    return F.struct(
        F.struct(node.alias("node")).alias("commentEdge"),
        F.struct(F.col("subject_id").alias("id")).alias("subject"),
    )


def comment_receipts(comments: DataFrame) -> DataFrame:
    """Return the ``receipt`` for each stored comment."""
    return comments.select("request_id", build_receipt_struct().alias("receipt"))


def extract_subject_ids(lookup_responses: DataFrame) -> DataFrame:
    """Replace each logged lookup's ``response`` with the ``subject_id`` parsed from it.

    The ID is the string at ``repository.pullRequest.id``. It is null if that field is missing or
    any part of the response is malformed.
    """
    subject_id = get_string(F.col("document"), "$.repository.pullRequest.id")
    parsed = with_json_object(lookup_responses, "response", "document")
    return parsed.withColumn("subject_id", subject_id).drop("response", "document")


def parse_lookup_log(lookup_responses: DataFrame) -> DataFrame:
    """Parse the lookup log into one row per run: ``request_id``, ``logged_at`` and ``subject_id``.

    A run performs one lookup, so any extra log rows are duplicates. Deduplicating after parsing
    keeps the raw responses out of the shuffle.
    """
    return extract_subject_ids(lookup_responses).dropDuplicates(["request_id"])


def parse_post_responses(post_responses: DataFrame) -> DataFrame:
    """Parse each logged post ``response`` into status, comment and error columns.

    ``status`` is ``posted`` for a receipt, which has a ``subject_id`` and usually ``body`` and
    ``created_at``; ``refused`` for a list of errors, with ``error_type`` taken from the first; and
    ``unreadable`` for anything else.
    """
    document = F.col("document")
    is_posted = F.col("subject_id").isNotNull()
    is_refused = ~is_posted & get_variant(document, "$.errors[0]").isNotNull()
    fields = {
        "status": F.when(is_posted, "posted")
        .when(is_refused, "refused")
        .otherwise("unreadable"),
        "body": F.when(is_posted, get_string(document, "$.commentEdge.node.body")),
        "created_at": F.when(
            is_posted, get_string(document, "$.commentEdge.node.createdAt")
        ),
        "error_type": F.when(is_refused, get_string(document, "$.errors[0].type")),
    }
    return (
        with_json_object(post_responses, "response", "document")
        .withColumn("subject_id", get_string(document, "$.subject.id"))
        .withColumns(fields)
        .withColumn("created_at", parse_receipt_time(F.col("created_at")))
        .drop("document")
    )
