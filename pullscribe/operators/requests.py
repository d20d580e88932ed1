"""Parse and validate comment requests. Invalid rows get an error code and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.functions.addresses import (
    is_non_empty,
    extract_owner,
    extract_pull_number,
    extract_repo,
)

# Comment text used when a request has no body.
DEFAULT_BODY = "Some Comment"

# Error codes and their messages, in validation order.
ERROR_MESSAGES = {
    "missing_repository": "not able to obtain GITHUB_REPOSITORY from process.env",
    "missing_ref": "GITHUB_REF is missing in process.env",
    "invalid_repository": "repository is not owner/name",
    "invalid_pull_number": "ref holds no valid pull number",
    "no_response": "no lookup response was logged",
    "not_found": "pull request not found",
}


def build_validation_checks() -> dict[str, Column]:
    """Return the failure conditions that need no lookup, by error code, in validation order."""
    return {
        "missing_repository": ~is_non_empty(F.col("repository")),
        "missing_ref": ~is_non_empty(F.col("ref")),
        "invalid_repository": F.col("repo").isNull(),
        "invalid_pull_number": F.col("pull_number").isNull(),
    }


def has_repository_and_ref() -> Column:
    """Return whether a request has a repository and a ref. Only such requests reach the service."""
    return is_non_empty(F.col("repository")) & is_non_empty(F.col("ref"))


def split_repository(requests: DataFrame) -> DataFrame:
    """Add ``owner`` and ``repo``, the first two segments of ``repository``."""
    repository = F.col("repository")
    return requests.withColumns(
        {"owner": extract_owner(repository), "repo": extract_repo(repository)}
    )


def parse_pull_number(requests: DataFrame) -> DataFrame:
    """Add the ``pull_number`` parsed from ``ref``."""
    return requests.withColumn("pull_number", extract_pull_number(F.col("ref")))


def bind_body(requests: DataFrame, default_body: str = DEFAULT_BODY) -> DataFrame:
    """Fill a null ``body`` with the default. Other values, including empty strings, are kept."""
    return requests.withColumn("body", F.coalesce("body", F.lit(default_body)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``error_code`` to parsed requests: the first failed check, or null if all pass."""
    error_codes = [
        F.when(condition, code) for code, condition in build_validation_checks().items()
    ]
    return requests.withColumn("error_code", F.coalesce(*error_codes))


def add_lookup_keys(requests: DataFrame) -> DataFrame:
    """Add each request's lookup key, and an ``error_code`` if the key is incomplete."""
    return validate_requests(parse_pull_number(split_repository(requests)))
