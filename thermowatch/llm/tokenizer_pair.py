"""Run a byte-level BPE tokenizer (A) and a SentencePiece model (B) over the same bytes.

Tokens from both share one code space: `2 * id` for A and `2 * id + 1` for B.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from thermowatch.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    row_sums,
    unpack_binary,
)
from thermowatch.llm.pieces import PieceCache, load_tokenizer

_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it overrides the model's setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE_TEXT = " It's  42 degrees.\r\n\nCafé,\tnow \n (so) <s> ﬁne ?  "


class Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ids, end byte offsets in the batch, and each text's token offset."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _byte_level_vocabulary(tokenizer: Tokenizer) -> Iterator[bytes]:
    """Yield each token's bytes. The vocabulary maps printable Latin-1 to itself, and other bytes to U+0100 onwards."""
    non_printable = [
        value for value in range(256) if not (33 <= value <= 126 or 161 <= value != 173)
    ]
    to_latin = dict(enumerate(non_printable, 256))
    for token_id in range(max(tokenizer.get_vocab().values()) + 1):
        yield (tokenizer.id_to_token(token_id) or "").translate(to_latin).encode(
            "latin-1", "replace"
        )


def _sentencepiece_vocabulary(model: SentencePieceProcessor) -> Iterator[bytes]:
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id)
        yield (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


class TokenizerPair:
    """Encodes with both tokenizers. Special tokens are never added, and any in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        # Disable B's dummy prefix so that the leading space is added once per text, as for A, rather than per word.
        self._b = SentencePieceProcessor(
            model_proto=sentencepiece_model + _NO_DUMMY_PREFIX
        )
        vocabs = list(_byte_level_vocabulary(self._a)), list(
            _sentencepiece_vocabulary(self._b)
        )
        self._entries = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self._inseparable = np.zeros((256, 256), bool)
        for token in vocabs[1]:
            self._inseparable[list(token[:-1]), list(token[1:])] = True
        self._cache = PieceCache(self._codes_of)

    def _codes_of(self, pieces: list[str]) -> list[bytes]:
        def pack_codes(ids: list[list[int]], tokenizer_index: int) -> pa.Array:
            return pack_binary(
                np.fromiter(chain.from_iterable(ids), "<u4") * 2 + tokenizer_index,
                lengths_to_offsets(list(map(len, ids))),
            )

        ids_a = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(pieces, add_special_tokens=False)
        ]
        ids_b = self._b.encode(pieces, num_threads=1)
        return pc.binary_join_element_wise(
            pack_codes(ids_a, 0), pack_codes(ids_b, 1), _EMPTY_BYTES
        ).to_pylist()

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenize each text with a leading space. Texts that are empty or fail either round trip yield no tokens."""
        texts = texts.cast(pa.large_binary())
        prefixed = pc.binary_join_element_wise(
            pa.scalar(b" ", pa.large_binary()), texts, _EMPTY_BYTES
        )
        encoded = self._cache.encode(prefixed, self._inseparable)
        codes, is_valid, outputs = (
            encoded.values.to_numpy(),
            np.diff(unpack_binary(texts)[1]) > 0,
            [],
        )
        for tokenizer_index, vocab in enumerate(self._entries):
            tokenizer_mask = codes & 1 == tokenizer_index
            ids, counts = codes.compress(tokenizer_mask) >> 1, row_sums(
                tokenizer_mask, encoded.offsets.to_numpy()
            )
            data, starts = unpack_binary(vocab.take(ids))
            is_valid &= pc.equal(
                pack_binary(data, starts[lengths_to_offsets(counts)]), prefixed
            ).to_numpy(zero_copy_only=False)
            outputs.append((ids, np.diff(starts), counts))

        def select_valid_tokens(
            ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray
        ) -> Tokens:
            keep_mask = np.repeat(is_valid, counts)
            return Tokens(
                ids[keep_mask],
                np.cumsum(lengths[keep_mask]),
                lengths_to_offsets(counts * is_valid),
            )

        return select_valid_tokens(*outputs[0]), select_valid_tokens(*outputs[1])


def load_tokenizer_pair(
    tokenizer_path: str, sentencepiece_path: str
) -> tuple[str, bytes]:
    """Load and validate the `TokenizerPair` constructor arguments from files on the submitting machine."""
    args = load_tokenizer(tokenizer_path), Path(sentencepiece_path).read_bytes()
    probe_ids = TokenizerPair(*args).encode(pa.array([_PROBE_TEXT]))[1].ids.tolist()
    if probe_ids != SentencePieceProcessor(model_proto=args[1]).encode(_PROBE_TEXT):
        raise ValueError(
            f"{tokenizer_path} and {sentencepiece_path} must keep every byte, and the latter add a space"
        )
    return args
