"""Token shard file format. All numbers are little-endian.

    frames   one Zstandard frame per document, containing its token ids as unsigned 16- or 32-bit integers
    index    one `INDEX_ENTRY` per document, in the same order
    footer   SHA-256 of the dictionary, bytes per token id, document count, and format name

Frames are compressed independently to allow random access to documents. A compression dictionary shared by all shards
improves the compression ratio of short documents.
"""

import hashlib
import zlib
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import zstandard

INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
        ("crc32", "<u4"),
    ]
)
_FOOTER = np.dtype(
    [
        ("dictionary_sha256", "V32"),
        ("id_bytes", "u1"),
        ("n_documents", "<u8"),
        ("format", "S8"),
    ]
)
_FORMAT_NAME = b"TOKENS01"


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the token ids as 32-bit integers, regardless of their stored width."""
    return zlib.crc32(ids.astype("<u4"))


def serialize(ids: np.ndarray, id_bytes: int) -> bytes:
    return ids.astype(f"<u{id_bytes}").tobytes()


def write_shard(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    dictionary: bytes,
    id_bytes: int,
    level: int,
) -> np.ndarray:
    """Write (document id, token ids) pairs to a shard and return its index."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    entries, offset = [], 0
    for doc_id, ids in documents:
        frame = compressor.compress(serialize(ids, id_bytes))
        file.write(frame)
        entries.append(
            (
                doc_id or 0,
                doc_id is not None,
                offset,
                len(frame),
                len(ids),
                checksum(ids),
            )
        )
        offset += len(frame)
    index = np.array(entries, INDEX_ENTRY)
    footer = np.array(
        (hashlib.sha256(dictionary).digest(), id_bytes, len(index), _FORMAT_NAME),
        _FOOTER,
    )
    file.write(index.tobytes() + footer.tobytes())
    return index


class ShardReader:
    """Random-access reader for an open shard. Documents are located by their entries in `index`."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        file.seek(-_FOOTER.itemsize, 2)
        dictionary_hash, self._id_bytes, n_docs, magic = np.frombuffer(
            file.read(_FOOTER.itemsize), _FOOTER
        ).item()
        if magic != _FORMAT_NAME:
            raise ValueError("this is not a complete token shard")
        if dictionary_hash != hashlib.sha256(dictionary).digest():
            raise ValueError("this shard was written with another dictionary")
        file.seek(-_FOOTER.itemsize - n_docs * INDEX_ENTRY.itemsize, 2)
        self.index = np.frombuffer(
            file.read(n_docs * INDEX_ENTRY.itemsize), INDEX_ENTRY
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def ids(self, entry: np.void) -> np.ndarray:
        self._file.seek(int(entry["offset"]))
        ids = np.frombuffer(
            self._decompressor.decompress(self._file.read(int(entry["size"]))),
            f"<u{self._id_bytes}",
        )
        if checksum(ids) != entry["crc32"]:
            raise ValueError(f"the ids of document {entry['doc_id']} are damaged")
        return ids
