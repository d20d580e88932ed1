"""Compute checksums of formatted conversations for validation against their source data."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.chat import ChatFormat
from pullscribe.sources.scratch import materialize

_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGEST_COLUMNS = {"turns_sha256": "turns_text", "loss_sha256": "loss_text"}


def audit_conversations(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute counts and checksums per conversation, using only the output of ``chat_format``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each
    value. ``loss_sha256`` hashes the unescaped text selected by the loss mask, which has
    ``loss_chars`` code points. A null id is treated like any other, and empty input gives no rows.
    """
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parts = (
        chat_format.read_masks(formatted)
        .withColumn("turns", chat_format.read_turns(F.col("text")))
        .withColumn("turns_text", F.array_join(lines, ""))
        .select(
            "conv_id",
            "part",
            "parts",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2("turns_text", 256).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("text").cast("bigint").alias("formatted_chars"),
            *[
                F.when(F.col("parts") > 1, F.col(name)).alias(name)
                for name in _DIGEST_COLUMNS.values()
            ],
        )
    )
    parts = materialize(parts, "chat-digests")
    single_part = parts.filter("parts = 1").drop(
        "part", "parts", *_DIGEST_COLUMNS.values()
    )
    schema = pa.schema(
        (n, pa.string() if n in _DIGEST_COLUMNS else pa.int64())
        for n in single_part.columns
    )

    def aggregate_parts(batches: Batches) -> Batches:
        rows = (
            row
            for batch in arrays.rebatch_by_rows(batches, 1)
            for row in batch.to_pylist()
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            result = {"conv_id": conv_id, **dict.fromkeys(_COUNT_COLUMNS, 0)}
            hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
            for part in conv_parts:
                result |= {name: result[name] + part[name] for name in _COUNT_COLUMNS}
                for name, text_column in _DIGEST_COLUMNS.items():
                    hashers[name].update(part[text_column].encode())
            result |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist([result], schema)

    # SHA-256 digests cannot be merged, so hash multi-part conversations incrementally, in order.
    multi_part = parts.filter("parts > 1").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.unionByName(
        sorted_parts.mapInArrow(aggregate_parts, single_part.schema)
    )
