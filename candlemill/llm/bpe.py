"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task splits a batch of texts into pre-tokens, applies the merges once per distinct pre-token
using a segment tree, and assembles each text's token ids from the results. All transforms map rows
one to one, regardless of document id, and need no shuffle.
"""

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType
from tokenizers import Regex, normalizers

from candlemill.llm import arrays
from candlemill.llm.arrays import RaggedArray
from candlemill.llm.corpus import (
    BINARY,
    INT,
    Columns,
    map_texts,
    build_record_batch,
    slice_by_size,
)
from candlemill.llm.merge_trees import Merges
from candlemill.schemas import LONG, TEXT, schema_of

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level pre-tokenizer splits text by these character classes and after these English
# contraction suffixes.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Larger batches have a higher share of duplicate pre-tokens, which are only merged once.
_BATCH_BYTES = 3 << 20
_PACKED_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = schema_of(doc_id=LONG, n_tokens=LONG, token_ids=ArrayType(INT))
_DECODED_SCHEMA = schema_of(doc_id=LONG, text=TEXT)
_ROUND_TRIP_SCHEMA = schema_of(doc_id=LONG, n_tokens=LONG, packed_ids=BINARY, text=TEXT)


class Vocabulary(NamedTuple):
    """Byte and special token ids, merge rules in rank order, and the bytes of each token id."""

    byte_ids: np.ndarray
    special_ids: dict[str, int]
    pairs: np.ndarray
    merged: np.ndarray
    spellings: pa.BinaryArray
    character_classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a local vocabulary file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = {
            ids[left] << 32 | ids[right]: ids[left + right]
            for left, right in merge_pairs
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token in ids.keys() - special_ids.keys():
            id_to_bytes[ids[token]] = bytes(map(char_to_byte.get, token))
        return cls(
            np.array([ids[char] for char in byte_chars]),
            special_ids,
            np.fromiter(merges.keys(), np.int64),
            np.fromiter(merges.values(), np.int64),
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            _character_classes(),
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids``; a null or empty text has no tokens.

    No special tokens are added, but any that appear in the text are encoded with their own ids.
    """
    broadcast_vocab = _broadcast_vocabulary(documents, vocabulary)

    def encode(texts: pa.BinaryArray) -> Columns:
        ids, bounds = _encode(texts, Vocabulary(*broadcast_vocab.value))
        id_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids.astype(np.int32)
        )
        return {"n_tokens": np.diff(bounds), "token_ids": id_lists}

    return map_texts(documents, encode, _ENCODED_SCHEMA, _BATCH_BYTES)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become the Unicode replacement character.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded_df, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(lengths, _BATCH_BYTES // _PACKED_DTYPE.itemsize):
                flat_ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
                ids = RaggedArray(flat_ids, arrays.lengths_to_bounds(lengths[rows]))
                texts = _decode(ids, Vocabulary(*broadcast_vocab.value))
                yield build_record_batch(
                    {"doc_id": batch["doc_id"][rows], "text": texts}, _DECODED_SCHEMA
                )

    return encoded_df.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
        decode, _DECODED_SCHEMA
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, to verify that a vocabulary is lossless on a corpus.

    Returns ``doc_id``, ``n_tokens``, the ids as little-endian 32-bit integers in ``packed_ids``,
    and the ``text`` decoded from them.
    """
    broadcast_vocab = _broadcast_vocabulary(documents, vocabulary)

    def encode_and_decode(texts: pa.BinaryArray) -> Columns:
        ids = _encode(texts, Vocabulary(*broadcast_vocab.value))
        decoded = _decode(ids, Vocabulary(*broadcast_vocab.value))
        return {
            "n_tokens": np.diff(ids.bounds),
            "packed_ids": _pack_ids(ids),
            "text": decoded,
        }

    return map_texts(documents, encode_and_decode, _ROUND_TRIP_SCHEMA, _BATCH_BYTES)


def pre_tokenize(
    texts: list[str], vocabulary: Vocabulary
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pre-tokens and return them with each text's offsets into that array.

    Merges never cross pre-token boundaries. A pre-token is a special token, a contraction suffix,
    or a run of one character class. When more text follows a whitespace run, the run's last
    character is split off; if it is a space, it becomes the prefix of the next pre-token.
    """
    code_points, bounds = arrays.to_code_points(texts)
    special_starts, special_ends = _find_special_tokens(texts, bounds, vocabulary)
    classes = vocabulary.character_classes.take(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[bounds] = is_boundary[special_starts] = is_boundary[special_ends] = True
    is_start = is_boundary | np.append(arrays.changes(classes), True)

    last_spaces = np.flatnonzero((classes == _SPACE) & is_start[1:] & ~is_boundary[1:])
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    is_start[
        arrays.expand_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False

    data = np.frombuffer("".join(texts).encode(), np.uint8)
    splits = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    return arrays.to_binary_array(
        RaggedArray(data, byte_offsets[splits])
    ), np.searchsorted(splits, bounds)


def _find_special_tokens(
    texts: list[str], bounds: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start and end offsets of the special tokens in ``texts``."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    spans = [
        offset + np.array(m.span())
        for offset, s in zip(bounds, texts)
        for m in pattern.finditer(s)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _encode(texts: pa.BinaryArray, vocabulary: Vocabulary) -> RaggedArray:
    pre_tokens, bounds = pre_tokenize(arrays.decode_utf8(texts), vocabulary)
    specials = pa.array(vocabulary.special_ids.keys(), pa.binary())
    dict_encoded = pa.concat_arrays([specials, pre_tokens]).dictionary_encode()
    data, pre_token_bounds = arrays.from_binary_array(
        dict_encoded.dictionary[len(specials) :]
    )
    merges = Merges(vocabulary.pairs, vocabulary.merged)
    regular_ids = merges.apply(RaggedArray(vocabulary.byte_ids[data], pre_token_bounds))
    special_ids = RaggedArray(
        np.array([*vocabulary.special_ids.values()]), np.arange(len(specials) + 1)
    )
    id_lookup = pa.concat_arrays([_pack_ids(special_ids), _pack_ids(regular_ids)])
    packed, pre_token_bounds = arrays.from_binary_array(
        id_lookup.take(dict_encoded.indices[len(specials) :])
    )
    return RaggedArray(
        packed.view(_PACKED_DTYPE), pre_token_bounds[bounds] // _PACKED_DTYPE.itemsize
    )


def _decode(ids: RaggedArray, vocabulary: Vocabulary) -> list[str]:
    in_vocab = (ids.units >= 0) & (ids.units < len(vocabulary.spellings))
    data, token_bounds = arrays.from_binary_array(
        vocabulary.spellings.take(ids.units[in_vocab])
    )
    bounds = token_bounds[arrays.lengths_to_bounds(in_vocab)[ids.bounds]]
    return arrays.decode_utf8(arrays.to_binary_array(RaggedArray(data, bounds)))


def _pack_ids(ids: RaggedArray) -> pa.BinaryArray:
    data = ids.units.astype(_PACKED_DTYPE, copy=False).view(np.uint8)
    return arrays.to_binary_array(
        RaggedArray(data, ids.bounds * _PACKED_DTYPE.itemsize)
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary as a plain tuple, so deserializing it needs no extra import."""
    return df.sparkSession.sparkContext.broadcast(tuple(vocabulary))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character. Visible characters map to themselves."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library.

    Vocabularies are trained and used with that library, so letters added in later Unicode versions
    must not be classified as letters here.
    """
    code_points = np.arange(0x110000, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        class_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[arrays.to_code_points([class_chars]).units] = class_id
    return classes
