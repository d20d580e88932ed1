"""Encode and decode documents with a BPE vocabulary in the ``tokenizers`` JSON format.

Each task deduplicates the words in a batch of texts, applies the BPE merges to them using
:mod:`rank arrays <pullscribe.llm.merges>` and maps the results back to the texts. No shuffle is
needed, and the ids match those of the ``tokenizers`` library with ``add_special_tokens=False``.
"""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from pullscribe.llm import arrays
from pullscribe.llm.arrays import Batches
from pullscribe.llm.columns import select_id_and_text
from pullscribe.llm.merges import MergeTable

# Packed ids are stored as contiguous little-endian unsigned 32-bit integers.
PACKED_ID_DTYPE = np.dtype("<u4")

# Larger batches have a lower proportion of distinct words, so they need less merging overall.
_BATCH_BYTES = 8 * 2**20
# As Python objects, chunks and their words use about 30 times their raw size.
_CHUNKS_PER_STEP = 2**12
# Default pre-tokenizer pattern for byte-level vocabularies that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Cyrillic, punctuation, kana and Han characters that are unchanged by NFC and whose case and
# class are stable across Unicode versions. All others are normalised and split by ``tokenizers``.
FAST_PATH_CHARACTERS = "\t-\r -~¡-ɏЀ-џ‐-‧ぁ-ん一-龥"
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _get_section_steps(section: dict | None, name: str) -> list[dict]:
    return section.get(name, [section]) if section else []


def _get_pretokenizer_pattern(spec: dict) -> str:
    """Return the regex that matches words. Raise ``ValueError`` if the spec is unsupported."""
    model = spec["model"]
    normalisers = _get_section_steps(spec["normalizer"], "normalizers")
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and (spec["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
    )
    supported_normalisers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        _WHITESPACE_NORMALISER,
    ]
    match (
        _get_section_steps(spec["pre_tokenizer"], "pretokenizers")
        if is_plain_bpe
        else None
    ):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            if not normalisers:
                return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            keeps_spaces = " " in "".join(regex.findall(pattern, " a 1 . "))
            if not keeps_spaces and all(
                step in supported_normalisers for step in normalisers
            ):
                return pattern
    raise ValueError("only plain byte-level BPE vocabularies are supported")


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Compile with the faster ``re`` module, limiting Unicode classes to fast-path characters."""
    fast_path_chars = re.sub(
        f"[^{FAST_PATH_CHARACTERS}]", "", "".join(map(chr, range(0xD800)))
    )

    def expand_class(match: re.Match) -> str:
        return re.escape(
            "".join(regex.findall(match[0], fast_path_chars + fast_path_chars.lower()))
        )

    unicode_class = r"\\p\{\w+\}"
    bracketed_pattern = re.sub(rf"{unicode_class}(?![^\[]*\])", r"[\g<0>]", pattern)
    return re.compile(re.sub(unicode_class, expand_class, bracketed_pattern))


def _concat_list_groups(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of consecutive lists into one."""
    return arrays.to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode in the system memory pool; Arrow's default retains old hash tables."""
    return pc.dictionary_encode(values, memory_pool=pa.system_memory_pool())


class BpeTokenizer:
    """Byte-level BPE tokenizer, loaded once on the driver and sent to the tasks.

    Each of the ``markers`` is added as a special token with the next available id.
    """

    def __init__(self, path: str, markers: Sequence[str] = ()):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        pattern = _get_pretokenizer_pattern(spec)
        vocab = spec["model"]["vocab"]
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        for marker in markers:
            self.specials.setdefault(
                marker, max([*vocab.values(), *self.specials.values()]) + 1
            )
        if any(special.split() != [special] for special in self.specials):
            raise ValueError("a special token must not be empty or hold white space")
        specials_by_length = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '$.'})"
        )

        self._keeps_spaces = pattern == _BYTE_LEVEL_PATTERN
        self._lowers = {"type": "Lowercase"} in _get_section_steps(
            spec["normalizer"], "normalizers"
        )
        self._normaliser = Tokenizer.from_file(path).normalizer
        self._words = _compile_fast_path_pattern(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        characters = _bytes_to_unicode()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._inner_ids = np.array(
            [vocab[character] for character in characters], np.int32
        )
        self._final_ids = np.array(
            [vocab[character + suffix] for character in characters], np.int32
        )
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merges = MergeTable.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        char_to_byte = {character: byte for byte, character in enumerate(characters)}
        to_bytes = (
            (lambda token: bytes(map(char_to_byte.get, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            i: to_bytes(token)
            for token, i in vocab.items()
            if token not in self.specials
        }
        id_to_bytes |= {
            token_id: special.encode() for special, token_id in self.specials.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)]
        )
        self._separator = b"" if spec["decoder"] else b" "
        self.is_lossless = self._keeps_spaces and bool(spec["decoder"]) and not suffix

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Texts must not be null."""
        chunks, offsets = self._chunks(texts)
        return _concat_list_groups(
            self._encode_chunks(chunks.dictionary).take(chunks.indices), offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.list_flatten(ids).cast(pa.int64()).fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        is_known[is_known] = self._spellings.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[is_known]
        ]
        offsets = arrays.lengths_to_offsets(is_known)[
            arrays.lengths_to_offsets(arrays.get_list_lengths(ids))
        ]
        tokens = arrays.to_list_array(self._spellings.take(flat_ids[is_known]), offsets)
        texts = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def byte_lengths(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's length in source bytes, assuming a lossless vocabulary."""
        return pc.binary_length(self._spellings).fill_null(0).to_numpy()[ids]

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks of all texts and each text's offsets into them."""
        data, offsets = arrays.get_bytes_and_offsets(texts)
        split_points = self._safe_cuts(data, offsets)
        return _dictionary_encode(
            arrays.to_binary_array(data, split_points)
        ), np.searchsorted(split_points, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.large_string())
        starts = range(0, len(chunks) + 1, _CHUNKS_PER_STEP)
        chunk_words = pa.concat_arrays(
            [self._split(texts.slice(i, _CHUNKS_PER_STEP)) for i in starts]
        )
        words = _dictionary_encode(chunk_words.values)
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        return _concat_list_groups(ids_per_word, chunk_words.offsets.to_numpy())

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find byte offsets that split the texts into chunks that can be encoded independently."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_spaces:
            # Whitespace runs are tokenized based on what follows, so split only by visible ASCII.
            is_visible = (data > 0x20) & (data < 0x7F)
            is_boundary[1:-2] = (data[1:-1] == 0x20) & (
                is_visible[:-2] | is_visible[2:]
            )
        else:
            is_boundary[:-1] = (data == 0x20) | (data == 0x0A)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize each chunk into normalised words and special tokens."""
        texts = chunks.to_numpy(zero_copy_only=False)
        words = list(
            map(self._words.findall, map(str.lower, texts) if self._lowers else texts)
        )
        slow_path_pattern = f"[^{FAST_PATH_CHARACTERS}]|{self._special.pattern}"
        for index in pc.indices_nonzero(
            pc.match_substring_regex(chunks, slow_path_pattern)
        ).to_pylist():
            words[index] = self._split_with_care(texts[index])
        return pa.array(words, pa.list_(pa.string()))

    def _split_with_care(self, chunk: str) -> list[str]:
        words = []
        for index, segment in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(segment)
            elif segment:
                segment = (
                    self._normaliser.normalize_str(segment)
                    if self._normaliser
                    else segment
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(segment)]
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.get_bytes_and_offsets(words)
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        merged = self._merges.merge(symbols, offsets)
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], merged.type
        )
        special_indices = pc.index_in(
            words, pa.array(list(self.specials), pa.string())
        ).cast(pa.int64())
        indices = pc.coalesce(special_indices, np.arange(len(words)) + len(special_ids))
        return pa.concat_arrays([special_ids, merged]).take(indices)


def encode_documents(
    documents: DataFrame, tokenizer: BpeTokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize each row of ``doc_id`` and ``text`` into a row of ``doc_id`` and ``ids``.

    ``ids`` is an integer array or, if ``packed``, a binary value of :data:`PACKED_ID_DTYPE` items.
    Texts are never truncated; null or empty texts produce no ids. Null document ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns an empty result.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, limit=_BATCH_BYTES):
            ids = tokenizer.encode(batch["text"])
            if packed:
                values = ids.values.to_numpy().astype(PACKED_ID_DTYPE)
                ids = arrays.to_binary_array(values, ids.offsets.to_numpy()).cast(
                    pa.binary()
                )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        arrays.release_memory()

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode packed or unpacked ``ids`` into a ``text`` column, replacing any existing one.

    Null ``ids`` decode to an empty string, and null or unknown elements are skipped.
    """
    is_packed = isinstance(encoded.schema["ids"].dataType, BinaryType)

    def to_id_lists(ids: pa.Array) -> pa.Array:
        if not is_packed:
            return ids.fill_null(pa.scalar([], ids.type))
        data, offsets = arrays.get_bytes_and_offsets(ids.fill_null(b""))
        return arrays.to_list_array(
            data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
        )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = to_id_lists(batch["ids"])
            for row_slice in arrays.slice_by_weight(
                arrays.get_list_lengths(ids), arrays.BATCH_BYTES // 16
            ):
                yield batch[row_slice].append_column(
                    "text", tokenizer.decode(ids[row_slice])
                )

    input_df = encoded.drop("text")
    return input_df.mapInArrow(
        decode_batches, input_df.withColumn("text", F.lit(None).cast("string")).schema
    )
