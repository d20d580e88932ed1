"""Pack encoded documents into as few fixed-length training sequences as possible.

Only the chunk-length histogram is collected, to :mod:`plan <pullscribe.llm.configurations>` how
many sequences use each combination of lengths. The n-th chunk of a given length is then assigned
the n-th slot of that length, so packing is global even though each task sees only its own chunks.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pullscribe.llm.bpe import PACKED_ID_DTYPE, BpeTokenizer, encode_documents
from pullscribe.llm.configurations import plan_sequences
from pullscribe.operators.ordered import add_row_numbers
from pullscribe.session import session_settings
from pullscribe.sources.scratch import materialize

SEQUENCE_LENGTH = 2048

# Materializing the chunks triggers encoding, which holds several off-heap copies of each batch.
_ENCODING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "5m"}
_SLOT_COLUMNS = [
    "length",
    "first_slot",
    "end_slot",
    "per_sequence",
    "first_sequence",
    "base",
]


def chunk_documents(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Encode each document, append ``eos_id`` and split only those that exceed ``capacity``.

    Returns ``doc_id``, the 0-based chunk index (``piece``), its ``start`` offset in the document,
    its ``length`` and its packed ``ids``. Null or empty text yields one chunk containing only
    ``eos_id``. Every row is chunked independently, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces no chunks.
    """
    bytes_per_id = PACKED_ID_DTYPE.itemsize
    ids_with_eos = F.concat("ids", F.lit(np.array([eos_id], PACKED_ID_DTYPE).tobytes()))
    last_token_idx = (F.length("ids") / bytes_per_id).cast("bigint") - 1
    chunk_starts = F.posexplode(F.sequence(F.lit(0), last_token_idx, F.lit(capacity)))
    return (
        encode_documents(documents, tokenizer, packed=True)
        .withColumn("ids", ids_with_eos)
        .select("doc_id", "ids", chunk_starts.alias("piece", "start"))
        .withColumn(
            "ids",
            F.substring(
                "ids", F.col("start") * bytes_per_id + 1, capacity * bytes_per_id
            ),
        )
        .withColumn("length", last_token_idx + 1)
        .select("doc_id", "piece", "start", "length", "ids")
    )


def _build_slot_table(plan: Counter) -> pa.Table:
    """Build a lookup table with the slot range for each chunk length in each configuration."""
    rows = []
    allocated_slots = Counter()
    first_sequence = 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        base_offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_slot = allocated_slots[length]
            allocated_slots[length] += per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_slot,
                    allocated_slots[length],
                    per_sequence,
                    first_sequence,
                    base_offset,
                )
            )
            base_offset += length * per_sequence
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal ``length`` are assigned
    slots in ``doc_id`` and ``piece`` order, and each duplicate row gets its own slot. Chunks whose
    length is null or outside 1 to ``capacity`` get nulls. Empty input produces an empty result.
    """
    rows = chunks.drop("sequence_id", "offset").select(
        "length",
        "doc_id",
        "piece",
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("row"),
    )
    with session_settings(chunks.sparkSession, _ENCODING_SETTINGS):
        rows = materialize(rows, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_rows = rows.filter(F.col("length").between(1, capacity))
    for length, count in valid_rows.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: a plan has a few thousand configurations regardless of the chunk count.
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram))
        )
    )

    numbered = add_row_numbers(rows, ["length"], ["doc_id", "piece", "copy"])
    slot = F.col("position") - 1 - F.col("first_slot")
    in_slot_range = (slot >= 0) & (F.col("position") <= F.col("end_slot"))
    return numbered.join(
        slots, (numbered.length == slots.length) & in_slot_range, "left"
    ).select(
        "row.*",
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (F.col("base") + slot % F.col("per_sequence") * slots.length).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and its chunk ``lengths``.

    Chunks without a sequence are dropped, and duplicate chunks each keep their own position. Other
    columns are ignored, and empty input produces no sequences.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        packed_chunks.dropna(subset=["sequence_id"])
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
