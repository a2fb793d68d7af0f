"""Pre-tokenize texts into pieces and cache their token ids to avoid re-encoding repeated words.

A piece is a word with its leading whitespace, or the punctuation after a word. This only works for tokenizers that
never merge across piece boundaries.
"""

import os
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from thermowatch.llm.arrays import to_list_array, pack_binary, unpack_binary
from thermowatch.llm.words import NOT_SPACE, byte_class

MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_LETTERS = byte_class(b"[A-Za-z]")
_PUNCTUATION = byte_class(b"[,.:;!?]")
_PROBE_TEXT = "It's  42 degrees.\n\nCafé,\tnow \n (so) 7 ?\n"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def split_pieces(
    texts: pa.Array, no_split_pairs: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat binary array of pieces and each text's offsets into it.

    Texts are never split between bytes `x` and `y` if `no_split_pairs[x, y]` is true.
    """
    data, offsets = unpack_binary(texts)
    raw_bytes = data.tobytes()
    is_word, is_letter, is_punct = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (NOT_SPACE, _LETTERS, _PUNCTUATION)
    )
    word_ends = np.flatnonzero(is_word[:-1] & ~is_word[1:]) + 1
    may_follow_space = (data[word_ends - 1] >= 0x80) & _WIDE_SPACE_BYTES[
        data[word_ends - 2]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_punct[1:]
    is_boundary[word_ends[~may_follow_space]] = True
    if no_split_pairs is not None:
        boundaries = np.flatnonzero(is_boundary)
        is_boundary[boundaries] = ~no_split_pairs[
            data[boundaries - 1], data[boundaries]
        ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def load_tokenizer(path: str) -> str:
    """Load a `tokenizers` file on the driver and return its JSON, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = _PROBE_TEXT + " a ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pieces = split_pieces(pa.array([probe]))[0].to_pylist()
    if [token_id for piece in pieces for token_id in encode(piece.decode())] != encode(
        probe
    ):
        raise ValueError(
            f"the tokens of {path} reach across words, which is not supported"
        )
    return tokenizer.to_str()


class PieceCache:
    """Encodes texts by caching a function that maps pieces to token ids packed as little-endian uint32."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[bytes]],
        capacity: int = MAX_CACHED_PIECES,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, no_split_pairs: np.ndarray | None = None
    ) -> pa.ListArray:
        pieces, offsets = split_pieces(texts, no_split_pairs)
        dict_encoded = pieces.dictionary_encode()
        packed_ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, piece_offsets = unpack_binary(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return to_list_array(data.view("<i4"), piece_offsets[offsets] // 4)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Keep the oldest entries, which tend to be the most frequent. Evict the rest to adapt to changing input.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_pieces([pieces[i].decode() for i in cache_misses]),
            strict=True,
        ):
            packed_ids[i] = ids
            if len(pieces[i]) <= _MAX_CACHED_PIECE_BYTES:
                self._known[pieces[i]] = ids
        return packed_ids
