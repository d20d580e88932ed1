"""Format conversations for fine-tuning, with a loss mask aligned by byte offsets.

Each conversation is rendered in full and encoded once. Rendering yields the sorted byte spans of
the training targets, encoding yields each token's byte span, and a binary search for overlaps
produces the mask. The template's markers are special tokens, so no token crosses a span boundary.
"""

import re
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.bpe import BpeTokenizer
from pullscribe.llm.columns import text_or_empty
from pullscribe.operators.keyed import look_up
from pullscribe.operators.ordered import add_exclusive_prefix_sum
from pullscribe.sources.scratch import materialize

# Conversations are split into parts by size; a typical training example is a single part. Each part
# contains the turns that start within the same byte range of this size, so that it fits in a task.
PART_BYTES = 2**20

# Maximum number of text characters that are compared or sampled when sorting turns.
_PREFIX_LENGTH = 256
_TURN_ORDER = ["is_last", "turn", "role", "opening", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, rendered as ``start``, role, ``text``, escaped text, ``end`` and a newline."""

    start: str = "<turn>"
    text: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        # Markers of this form cannot overlap or be formed by concatenating text with a marker.
        markers = astuple(self)
        if len(set(markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\\s]+>", m) for m in markers
        ):
            raise ValueError("markers must differ and have the form <name>")


class ChatFormat:
    """A chat template paired with a lossless tokenizer.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each marker or other special token. For example,
    ``</turn>`` becomes ``<\\/turn>``.
    """

    def __init__(self, vocabulary_path: str, template: ChatTemplate = ChatTemplate()):
        self.template = template
        self.codec = BpeTokenizer(vocabulary_path, astuple(template))
        if not self.codec.is_lossless:
            raise ValueError("the vocabulary must keep case and white space")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and special tokens in the text."""
        prefix_patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.codec.specials
        ]
        return F.regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(
        self,
        turns: DataFrame,
        loss_role: str = "assistant",
        loss_on_end: bool = False,
        part_bytes: int = PART_BYTES,
    ) -> DataFrame:
        """Render and encode conversations from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

        Returns ``conv_id``, the zero-based ``part`` index (see :data:`PART_BYTES`), the number of
        ``parts`` the conversation's bytes span, the rendered ``text``, its ``ids`` and a
        ``loss_mask``. The mask selects the texts of ``loss_role``, plus their end markers if
        ``loss_on_end`` is set. Concatenating the parts gives the text, ids and mask of the full
        conversation. Parts in which no turn starts are omitted.

        Null roles and texts are treated as empty, and texts may be of any length. A null ``turn``
        sorts last. Ties are broken by role, then by the first 256 characters and the MD5 of the
        text, and duplicate rows remain separate turns, regardless of conversation size. Rows with a
        null id form one conversation. Other columns are ignored, and empty input returns no rows.
        """
        start, text_marker, end = astuple(self.template)
        sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "rest")))

        def render_turn(turn: Column) -> Column:
            content = self.escape(F.concat(turn.opening, turn.rest))
            return F.struct(
                F.concat(
                    F.lit(start), self.escape(turn.role), F.lit(text_marker)
                ).alias("head"),
                F.concat(content, F.lit(end if loss_on_end else "")).alias("body"),
                F.lit("\n" if loss_on_end else f"{end}\n").alias("tail"),
                (turn.role == loss_role).alias("learned"),
            )

        def get_segments(turn: Column) -> Column:
            return F.array(turn.head, turn.body, turn.tail)

        rendered = (
            _assign_parts(turns, len(start + text_marker + end) + 1, part_bytes)
            .groupBy("conv_id", "part", "parts")
            .agg(F.transform(sorted_turns, render_turn).alias("turns"))
            .withColumn("segments", F.flatten(F.transform("turns", get_segments)))
            .select(
                "conv_id",
                "part",
                "parts",
                F.array_join("segments", "").alias("text"),
                F.transform("segments", lambda segment: F.octet_length(segment)).alias(
                    "bytes"
                ),
                F.col("turns.learned").alias("learned"),
            )
        )
        tokenizer = self.codec

        def encode_batches(batches: Batches) -> Batches:
            for batch in arrays.rebatch_by_bytes(batches):
                ids = tokenizer.encode(batch["text"])
                # Byte offsets are relative to the start of the batch's first conversation.
                segment_offsets = arrays.lengths_to_offsets(arrays.flat(batch["bytes"]))
                is_target = arrays.flat(batch["learned"])
                token_offsets = arrays.lengths_to_offsets(
                    tokenizer.byte_lengths(ids.values.to_numpy())
                )
                mask = compute_overlap_mask(
                    token_offsets,
                    segment_offsets[1::3][is_target],
                    segment_offsets[2::3][is_target],
                )
                masks = arrays.to_list_array(mask, ids.offsets.to_numpy())
                encoded = batch.drop_columns(["bytes", "learned"]).append_column(
                    "ids", ids
                )
                yield encoded.append_column("loss_mask", masks)

        base_schema = "conv_id long, part long, parts long, text string"
        return rendered.mapInArrow(
            encode_batches, f"{base_schema}, ids array<int>, loss_mask array<boolean>"
        )

    def read_turns(self, text: Column) -> Column:
        """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""
        start = self.template.start
        text_marker = self.template.text
        end = self.template.end

        def parse_turn(turn: Column) -> Column:
            role, content = (
                F.substring_index(turn, text_marker, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        turn_pattern = f"(?s){re.escape(start)}(.*?){re.escape(end)}"
        return F.transform(
            F.regexp_extract_all(text, F.lit(turn_pattern), 1), parse_turn
        )

    def read_masks(self, formatted: DataFrame) -> DataFrame:
        """Replace ``ids`` and ``loss_mask`` with the unescaped ``loss_text`` the mask selects."""
        tokenizer = self.codec
        input_columns = ["ids", "loss_mask"]

        def decode_batches(batches: Batches) -> Batches:
            for batch in arrays.rebatch_by_bytes(batches):
                ids, mask = (arrays.flat(batch[name]) for name in input_columns)
                offsets = arrays.lengths_to_offsets(mask)[
                    arrays.lengths_to_offsets(arrays.get_list_lengths(batch["ids"]))
                ]
                texts = tokenizer.decode(arrays.to_list_array(ids[mask], offsets))
                yield batch.drop_columns(input_columns).append_column(
                    "loss_text", texts
                )

        schema = (
            formatted.drop(*input_columns).withColumn("loss_text", F.lit("")).schema
        )
        decoded = formatted.mapInArrow(decode_batches, schema)
        return decoded.withColumn("loss_text", self.unescape(F.col("loss_text")))


def compute_overlap_mask(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the given sorted, disjoint spans."""
    starts, ends = starts[starts < ends], ends[starts < ends]
    span_indices = np.searchsorted(ends, token_offsets[:-1], "right")
    return np.append(starts, token_offsets[-1])[span_indices] < token_offsets[1:]


def _assign_parts(turns: DataFrame, marker_bytes: int, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``parts`` columns. Single-part conversations skip the prefix sum."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        F.substring(text, 1, _PREFIX_LENGTH).alias("opening"),
        F.unhex(F.md5(text)).alias("digest"),
        F.substr(text, F.lit(_PREFIX_LENGTH + 1)).alias("rest"),
        (F.octet_length(role) + F.octet_length(text) + marker_bytes).alias("size"),
    )
    part_counts = turns.groupBy("key").agg(
        F.ceil(F.sum("size") / part_bytes).alias("parts")
    )
    oversized = materialize(
        part_counts.filter(F.col("parts") > 1), "long-conversations"
    )
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "parts": F.lit(1).cast("bigint"),
    }
    single_part = look_up(turns, oversized, ["key"], "left_anti").withColumns(
        single_part_columns
    )

    tiebreaker = {"copy": F.monotonically_increasing_id()}
    turns_to_split = materialize(
        look_up(turns, oversized, ["key"], "inner").withColumns(tiebreaker),
        "long-turns",
    )
    with_offsets = add_exclusive_prefix_sum(
        turns_to_split, ["key"], [*_TURN_ORDER, *tiebreaker], "size"
    )
    multi_part = with_offsets.withColumn("part", F.floor(F.col("before") / part_bytes))
    return single_part.union(multi_part.select(single_part.columns)).select(
        "key.*", "*"
    )
