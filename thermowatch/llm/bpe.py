"""Encode documents to token ids and decode them, using the byte-level BPE vocabulary from a `tokenizers` file.

Text is split into words by the file's own normaliser and pre-tokeniser, so the library's Unicode tables apply. Merges
are handled by `backtracking`, and decoding looks tokens up in an offset table. Both run in one pass with no shuffle.
"""

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermowatch.llm.arrays import lengths_to_offsets, unpack_binary
from thermowatch.llm.backtracking import BacktrackingEncoder
from thermowatch.llm.batches import Kernel, WorkerSingleton, add_computed
from thermowatch.llm.pieces import PieceCache, load_tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Code point offset that represents a symbol with the end-of-word suffix as a single character.
_WORD_END_SHIFT = 0x400
_ENCODED_SCHEMA = "ids array<int>, n_tokens long, ids_sha256 string"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))


def _load_tokenizer_spec(path: str) -> dict:
    """Parse a tokenizer file, rejecting options that would make results differ from the `tokenizers` library."""
    spec = json.loads(load_tokenizer(path))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if (
        model["type"] != "BPE"
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or any(
            symbol + suffix not in model["vocab"]
            for symbol in _SYMBOL_TO_BYTE
            for suffix in suffixes
        )
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or (
            spec["normalizer"]
            and any(token["normalized"] for token in spec["added_tokens"])
        )
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def _build_encoder(
    splitting: str, added: dict[str, int], symbols: dict[str, int], merges: np.ndarray
) -> PieceCache:
    tokenizer = Tokenizer.from_str(splitting)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    split_added = re.compile(
        f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
    ).split
    encoder = BacktrackingEncoder(symbols, map(np.ndarray.tolist, merges))
    word_end_shift = _WORD_END_SHIFT if len(symbols) > len(_SYMBOL_TO_BYTE) else 0

    def split_words(text: str) -> list[str]:
        return [word for word, _ in pre_tokenize(normalize(text))]

    def encode_word(word: str) -> list[int]:
        return encoder.encode(word[:-1] + chr(ord(word[-1]) + word_end_shift))

    # Fast path: most pieces are a space followed by Latin letters. If the library treats such a piece as one word,
    # use a precomputed character map instead of calling the library for every piece.
    char_map = {
        ord(character): "".join(split_words(character))
        for character in f" {_LATIN_LETTERS}"
    }
    is_latin = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
    probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
    fast_path = split_words(probe) == [probe.translate(char_map)] and not any(
        is_latin(f"{token}a") for token in added
    )

    def encode_pieces(pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            if fast_path and is_latin(piece):
                ids = encode_word(piece.translate(char_map))
            else:
                ids = []
                for part in split_added(piece):
                    ids += (
                        [added[part]]
                        if part in added
                        else chain.from_iterable(map(encode_word, split_words(part)))
                    )
            yield struct.pack(f"<{len(ids)}I", *ids)

    return PieceCache(encode_pieces)


def _make_encode_kernel(spark: SparkSession, spec: dict) -> Kernel:
    vocabulary = spec["model"]["vocab"]
    suffix = spec["model"]["end_of_word_suffix"]
    symbols = {symbol: vocabulary[symbol] for symbol in _SYMBOL_TO_BYTE}
    if suffix:
        symbols |= {
            chr(ord(symbol) + _WORD_END_SHIFT): vocabulary[symbol + suffix]
            for symbol in _SYMBOL_TO_BYTE
        }
    merges = np.array(
        [
            [vocabulary[token] for token in (*pair, "".join(pair))]
            for pair in spec["model"]["merges"]
        ]
    )
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    pre_tokenizer_json = json.dumps(
        spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
    )
    encoder = WorkerSingleton(
        spark, _build_encoder, pre_tokenizer_json, added_tokens, symbols, merges
    )

    def encode(texts: pa.Array) -> list:
        ids = encoder.get().encode(texts)
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        digests = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        return [ids, np.diff(offsets), digests]

    return encode


def _build_token_table(spec: dict) -> pa.LargeBinaryArray:
    """Build the lookup table from token id to decoded bytes, stored as a single byte buffer with offsets."""
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}

    def token_to_bytes(token: str) -> bytes:
        if not spec["decoder"]:
            return token.encode() + b" "
        return (
            bytes(map(_SYMBOL_TO_BYTE.get, token))
            if set(token) <= _SYMBOL_TO_BYTE.keys()
            else token.encode()
        )

    # The extra entry after the last id is empty and serves as the fallback for out-of-vocabulary ids.
    token_bytes = [
        token_to_bytes(id_to_token[i]) if i in id_to_token else b""
        for i in range(max(id_to_token) + 2)
    ]
    return pa.array(token_bytes, pa.large_binary())


def _make_decode_kernel(spark: SparkSession, spec: dict) -> Kernel:
    broadcast_table = spark.sparkContext.broadcast(_build_token_table(spec))
    without_trailing_space = slice(None if spec["decoder"] else -1)

    def decode(ids: pa.ListArray) -> list:
        table = broadcast_table.value
        indices = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32), len(table) - 1
        )
        data, token_offsets = unpack_binary(table.take(indices))
        text_spans = pairwise(
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ]
        )
        return [
            [
                str(data[start:end][without_trailing_space], "utf-8", "replace")
                for start, end in text_spans
            ]
        ]

    return decode


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each text, adding `ids`, `n_tokens` and `ids_sha256` (over the ids as little-endian 32-bit integers).

    The ids match the `tokenizers` library with special token insertion, truncation and padding disabled. A special
    token that appears literally in a text is encoded as its id. Null and empty texts have no ids, and duplicate rows
    get identical results. Running time is linear in the text length, even for a single long word. Empty input returns
    no rows.
    """
    return add_computed(
        documents,
        _ENCODED_SCHEMA,
        _make_encode_kernel(
            documents.sparkSession, _load_tokenizer_spec(tokenizer_path)
        ),
    )


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, matching the `tokenizers` library with special tokens kept.

    If the tokenizer file has no decoder, the token strings are joined with spaces. Null and out-of-vocabulary ids are
    skipped, and a null or empty list decodes to an empty string.
    """
    decode = _make_decode_kernel(df.sparkSession, _load_tokenizer_spec(tokenizer_path))
    return add_computed(df, "decoded string", decode, F.col("ids").cast("array<int>"))


def round_trip_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `encode_documents` and `decode_documents`, using one Python worker per task instead of two."""
    spec = _load_tokenizer_spec(tokenizer_path)
    encode, decode = (
        factory(documents.sparkSession, spec)
        for factory in (_make_encode_kernel, _make_decode_kernel)
    )

    def round_trip(texts: pa.Array) -> list:
        ids, *metadata = encode(texts)
        return [ids, *metadata, *decode(ids)]

    return add_computed(documents, f"{_ENCODED_SCHEMA}, decoded string", round_trip)
