"""Comment on pull requests in bulk with PySpark.

This module exports the steps of the core job. Everything else is in the subpackages.
"""

import sys

from pyspark import cloudpickle

from pullscribe.operators.outcomes import (
    annotate,
    request_failures,
    resolve_subjects,
    successes,
)
from pullscribe.operators.requests import (
    DEFAULT_BODY,
    bind_body,
    parse_pull_number,
    split_repository,
    validate_requests,
)
from pullscribe.operators.responses import comment_receipts, extract_subject_ids
from pullscribe.operators.snapshots import RepeatedKeyError, require_unique_keys
from pullscribe.session import build_session
from pullscribe.sources.comments import append_comments, read_comments
from pullscribe.sources.scratch import scratch_scope
from pullscribe.sources.snapshots import (
    index_snapshot,
    open_snapshot,
    read_checked_snapshot,
    read_snapshot,
)
from pullscribe.sources.tables import read_requests
from pullscribe.streaming.annotation import annotate_stream

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DEFAULT_BODY",
    "RepeatedKeyError",
    "annotate",
    "annotate_stream",
    "append_comments",
    "bind_body",
    "build_session",
    "comment_receipts",
    "extract_subject_ids",
    "index_snapshot",
    "open_snapshot",
    "parse_pull_number",
    "read_checked_snapshot",
    "read_comments",
    "read_requests",
    "read_snapshot",
    "request_failures",
    "require_unique_keys",
    "resolve_subjects",
    "scratch_scope",
    "split_repository",
    "successes",
    "validate_requests",
]
