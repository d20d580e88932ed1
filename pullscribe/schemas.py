"""Schemas of the tables that the library reads and writes. All timestamps are in UTC."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# The join key used to look up a pull request's opaque ID (subject_id).
LOOKUP_KEY = ["owner", "repo", "pull_number"]


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LOOKUP_KEY_FIELDS = build_schema(owner=STRING, repo=STRING, pull_number=INT)

REQUEST_FIELDS = build_schema(
    request_id=BIGINT,
    repository=STRING,
    ref=STRING,
    body=STRING,
    requested_at=TIMESTAMP_NTZ,
)
REQUESTS = build_schema(REQUEST_FIELDS, received_at=TIMESTAMP_NTZ)
REQUEST_LINES = build_schema(line_id=BIGINT, file_name=STRING, raw_line=STRING)

PULL_REQUESTS = build_schema(LOOKUP_KEY_FIELDS, subject_id=STRING)
CHANGES = build_schema(
    PULL_REQUESTS, changed_at=TIMESTAMP_NTZ, change_id=BIGINT, change_kind=STRING
)
# The state of a key as of a change. A null subject_id is a tombstone for a deleted key.
KEY_STATES = build_schema(PULL_REQUESTS, changed_at=TIMESTAMP_NTZ, change_id=BIGINT)
MOVES = build_schema(
    move_id=BIGINT, old_repository=STRING, new_repository=STRING, moved_at=TIMESTAMP_NTZ
)

RESPONSES = build_schema(request_id=BIGINT, response=STRING, logged_at=TIMESTAMP_NTZ)

COMMENTS = build_schema(
    request_id=BIGINT, subject_id=STRING, body=STRING, created_at=TIMESTAMP_NTZ
)
RECEIPT = build_schema(
    commentEdge=build_schema(node=build_schema(createdAt=TIMESTAMP_NTZ, body=STRING)),
    subject=build_schema(id=STRING),
)
_LOOKUP_RESULT_FIELDS = build_schema(build_schema(request_id=BIGINT), PULL_REQUESTS)
RESOLVED = build_schema(_LOOKUP_RESULT_FIELDS, error_code=STRING)
OUTCOMES = build_schema(
    _LOOKUP_RESULT_FIELDS, body=STRING, created_at=TIMESTAMP_NTZ, error_code=STRING
)
# Stored outcomes include the raw repository, ref and arrival time, which failure reports need.
STORED_OUTCOMES = build_schema(
    OUTCOMES, repository=STRING, ref=STRING, received_at=TIMESTAMP_NTZ
)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "comment_requests": REQUESTS,
    "request_lines": REQUEST_LINES,
    "pull_requests": PULL_REQUESTS,
    "pull_request_changes": CHANGES,
    "pull_request_listings": PULL_REQUESTS,
    "repository_moves": MOVES,
    "stored_comments": COMMENTS,
    "lookup_responses": RESPONSES,
    "post_responses": RESPONSES,
}
