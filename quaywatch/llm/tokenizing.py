"""Cached tokenization that produces exactly the same ids as the `tokenizers` library at a fraction of the cost.

Most words in a corpus are duplicates. If a tokenizer never merges across word boundaries, texts can be split
into units at those boundaries, and the library only has to encode each distinct unit once.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quaywatch.llm.arrays import from_byte_buffer, to_byte_buffer
from quaywatch.llm.unit_cache import TOKEN_ID_DTYPE, UnitCache

SLICE_BYTES = 1 << 22

# The only split pattern, besides the byte-level default, known to give the same ids after splitting into units.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL_SPACE = "Ġ"
_UNITS_PER_CALL = 128
_WHITESPACE = b" \n"
_PUNCTUATION = b"!#$%&*,.:;?"
_IS_SPLIT_CANDIDATE = bytes(byte in _WHITESPACE + _PUNCTUATION for byte in range(256))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder to the executors. Only the driver reads the file; its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text("utf-8"), end_id))


class Encoder:
    """Encodes texts and appends `end_id` to each.

    No other special tokens are added, but any that appear literally in a text keep their ids.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id
        self._by_unit = _is_safe_to_split(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, offsets = to_byte_buffer(texts)
        boundaries = (
            _find_unit_boundaries(data, offsets)
            if self._by_unit
            else np.unique(offsets)
        )
        units = from_byte_buffer(data, boundaries, pa.string()).dictionary_encode()
        id_bytes, unit_offsets = to_byte_buffer(
            self._known.ids_of(units.dictionary, self._encode_new).take(units.indices)
        )
        token_offsets = (
            unit_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(offsets))

    @cached_property
    def _known(self) -> UnitCache:
        return UnitCache(largest_id=len(self._is_word_edge) - 1)

    def _encode_new(self, units: list[str]) -> list[bytes]:
        encoded = [b""] * len(units)
        word_indices = []
        other_indices = []
        for index, unit in enumerate(units):
            is_word = self._by_unit and unit[0] == " " and unit[1:].isalpha()
            (word_indices if is_word else other_indices).append(index)
        for indices, encode in (
            (word_indices, self._encode_joined),
            (other_indices, self._encode_each),
        ):
            batches = _batch_units([units[index] for index in indices])
            for index, ids in zip(indices, chain.from_iterable(map(encode, batches))):
                encoded[index] = ids
        return encoded

    def _encode_each(self, units: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(units, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """Encode the words as one string, which halves the cost, then split the ids at word boundaries.

        Falls back to encoding each word separately if the boundary count differs from the word count.
        """
        (joined,) = self._encode_each(["".join(words)])
        boundaries = (
            np.flatnonzero(self._is_word_edge[np.frombuffer(joined, TOKEN_ID_DTYPE)])
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            [0, *(boundaries + TOKEN_ID_DTYPE.itemsize).tolist()]
            if self._word_end
            else [*boundaries.tolist(), len(joined)]
        )
        return [joined[start:end] for start, end in pairwise(offsets)]

    @cached_property
    def _word_end(self) -> str | None:
        return getattr(self._tokenizer.model, "end_of_word_suffix", None)

    @cached_property
    def _is_word_edge(self) -> np.ndarray:
        """Mask by token id: whether the token ends a word or, with no end-of-word suffix, starts with a space."""
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, np.bool_)
        is_boundary[list(vocabulary.values())] = [
            (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
            for token in vocabulary
        ]
        return is_boundary


def _batch_units(units: list[str]) -> list[list[str]]:
    return [
        units[start : start + _UNITS_PER_CALL]
        for start in range(0, len(units), _UNITS_PER_CALL)
    ]


def _is_safe_to_split(definition: dict) -> bool:
    """Return whether every tokenizer step is known to process the two sides of a unit boundary independently."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            definition[section].get(list_key, [definition[section]])
            if definition[section]
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            splits_at_boundaries = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_at_boundaries = pattern == _WORD_SPLIT
        case _:
            splits_at_boundaries = False
    token_spans_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or 1 in token["content"].encode().translate(_IS_SPLIT_CANDIDATE)
        for token in definition["added_tokens"]
    )
    normalizers_are_local = all(
        step in _LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
    )
    return splits_at_boundaries and normalizers_are_local and not token_spans_boundary


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 encoded Unicode whitespace character."""
    table = np.zeros((256, 256), np.bool_)
    for space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table.ravel()


_IS_WHITESPACE_SUFFIX = _build_whitespace_suffix_table()


def _find_unit_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into units.

    Splits fall between texts, before a space or newline that does not follow whitespace, and before
    punctuation that follows an ASCII letter.
    """
    is_boundary = np.frombuffer(
        bytearray(data).translate(_IS_SPLIT_CANDIDATE) + b"\0", np.bool_
    )
    candidates = np.flatnonzero(is_boundary)
    prev_byte = data.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    after_space = _IS_WHITESPACE_SUFFIX[
        second_prev_byte.astype(np.intp) << 8 | prev_byte
    ]
    is_boundary[candidates] = (
        after_letter | (data[candidates] <= ord(" ")) & ~after_space
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
