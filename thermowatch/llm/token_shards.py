"""Write a corpus as compressed token ids for training, and read it back in full or by document id.

A folder contains `dictionary.zstd`, the shards (see `shard_format`), and the Parquet table `manifest` with one row per
shard. The manifest is written last, and unlisted shards are ignored. Executors access the files through pyarrow.
"""

import math
import os
import struct
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from thermowatch.llm.arrays import lengths_to_offsets
from thermowatch.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    flat_map,
    split_batches,
)
from thermowatch.llm.columns import sanitise_text
from thermowatch.llm.pieces import PieceCache, load_tokenizer
from thermowatch.llm.shard_format import ShardReader, checksum, serialize, write_shard
from thermowatch.sources.files import Location

_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest"
_SHARD_SCHEMA = "file string, min_doc_id long, max_doc_id long, n_documents long, n_tokens long, n_bytes long"
_DOCUMENT_SCHEMA = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)
_PIECES_PER_CALL = 128
# Zstandard cannot train on fewer samples.
_MIN_SLICES = 8


@dataclass(frozen=True)
class ShardOptions:
    """Shard layout and compression options. Only `end_id` affects the token ids that are read back."""

    end_id: int = 0
    shard_documents: int = 100_000
    compression_level: int = 3
    dictionary_bytes: int = 64 * 2**10
    # Maximum count and byte length of the text slices whose token ids are used to train the dictionary.
    sample_slices: int = 2000
    slice_bytes: int = 4096


def _build_encoder(tokenizer_json: str) -> PieceCache:
    # Each task has one core, but `tokenizers` would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    separators = [
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
        and not (token.lstrip or token.rstrip or token.single_word or token.normalized)
    ]

    def encode_batch(texts: list[str]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(tokens)}I", *tokens.ids) for tokens in encodings]

    def encode_joined(pieces: list[str]) -> list[bytes]:
        """Encode the pieces as one text delimited by a special token, to amortize the per-text overhead."""
        (packed_ids,) = encode_batch([separators[0].join(pieces)])
        split_offsets = (
            4
            * np.flatnonzero(
                np.frombuffer(packed_ids, "<u4") == tokenizer.token_to_id(separators[0])
            )
        ).tolist()
        parts = [
            packed_ids[previous + 4 : end]
            for previous, end in pairwise([-4, *split_offsets, len(packed_ids)])
        ]
        return parts if len(parts) == len(pieces) else encode_batch(pieces)

    def encode_pieces(pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            yield from (encode_joined if separators else encode_batch)(
                pieces[start : start + _PIECES_PER_CALL]
            )

    return PieceCache(encode_pieces)


def _encode_with_end_token(
    encoder: PieceCache, texts: pa.Array, end_id: int
) -> Iterator[np.ndarray]:
    ids = encoder.encode(texts)
    flat_ids = ids.values.to_numpy()
    return (
        np.append(flat_ids[start:end], end_id)
        for start, end in pairwise(ids.offsets.to_numpy())
    )


def _train_dictionary(
    texts_df: DataFrame,
    encoder: WorkerSingleton[PieceCache],
    id_bytes: int,
    options: ShardOptions,
) -> bytes:
    def serialize_batch(batch: pa.Array) -> list:
        return [
            [
                serialize(ids, id_bytes)
                for ids in _encode_with_end_token(encoder.get(), batch, options.end_id)
            ]
        ]

    # Downsample first so that the tasks emit roughly one sample's worth of rows in total, rather than one each.
    slices_per_doc = options.sample_slices / max(texts_df.count(), 1)
    slice_bytes = options.slice_bytes
    downsampled_df = texts_df.sample(min(1.0, 4 * slices_per_doc), seed=0).withColumn(
        "text", F.col("text").cast("binary")
    )
    # When there are few documents, take several evenly spaced slices from the long ones.
    step = F.greatest(
        F.ceil(F.length("text") / math.ceil(slices_per_doc)), F.lit(slice_bytes)
    ).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), step)
    slices = F.transform(
        starts,
        lambda start: F.make_valid_utf8(
            F.substring("text", start, slice_bytes).cast("string")
        ),
    )
    slices_df = downsampled_df.select("doc_id", F.explode(slices).alias("slice"))
    sample_df = (
        slices_df.orderBy(F.xxhash64("doc_id", "slice"))
        .limit(options.sample_slices)
        .select("slice")
    )
    samples = (
        flat_map(sample_df, "ids binary", serialize_batch).toArrow()["ids"].to_pylist()
    )
    if len(samples) < _MIN_SLICES:
        return b""
    return zstandard.train_dictionary(
        options.dictionary_bytes, samples, k=256, d=8
    ).as_bytes()


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    options: ShardOptions = ShardOptions(),
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, write them in `doc_id` order, and return the manifest.

    A null or empty text is encoded as just the end id. Null ids sort first, ties are broken by a hash of the text,
    and duplicate rows are kept. A very long text is still written as one frame, and is sliced for dictionary
    training. With fewer than eight slices, no dictionary is trained and the manifest reports `dictionary_bytes` as
    zero. Empty input produces an empty manifest. Other columns are ignored. Raises `FileExistsError` if the folder
    already contains a manifest.

    The texts are shuffled once, to range-partition them by id. Each shard is renamed into place once complete, so
    failed or duplicate task attempts are safe.
    """
    spark = documents_df.sparkSession
    if Location(spark, f"{folder}/{_MANIFEST}").exists():
        raise FileExistsError(f"{folder} already holds token shards")
    tokenizer_json = load_tokenizer(tokenizer_path)
    id_bytes = (
        2
        if max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), options.end_id)
        < 2**16
        else 4
    )
    encoder = WorkerSingleton(spark, _build_encoder, tokenizer_json)
    texts_df = documents_df.select(
        sanitise_text().alias("text"), F.col("doc_id").cast("long")
    )

    dictionary = _train_dictionary(texts_df, encoder, id_bytes, options)
    Location(spark, folder).make_folder()
    uri = Location(spark, folder).arrow_uri()
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{root}/{_DICTIONARY}", compression=None) as file:
        file.write(dictionary)
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        encoded_docs = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                _encode_with_end_token(encoder.get(), batch["text"], options.end_id),
            )
            for batch in split_batches(batches)
        )
        for shard_id, first_doc in enumerate(encoded_docs):
            name = f"shard-{TaskContext.get().partitionId():07}-{shard_id:05}.tokens"
            temp_name = f".{uuid.uuid4().hex}"
            shard_docs = chain(
                [first_doc], islice(encoded_docs, options.shard_documents - 1)
            )
            with fs.open_output_stream(
                f"{root}/{temp_name}", compression=None, buffer_size=2**20
            ) as file:
                index = write_shard(
                    file, shard_docs, dictionary, id_bytes, options.compression_level
                )
            fs.move(f"{root}/{temp_name}", f"{root}/{name}")
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            row = (
                name,
                doc_ids[0],
                doc_ids[-1],
                len(index),
                int(index["n_tokens"].sum()),
                int(index["size"].sum()),
            )
            yield pa.RecordBatch.from_arrays([[value] for value in row], schema=schema)

    sort_keys = ("doc_id", F.xxhash64("text"))
    shards_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    shard_stats = shards_df.toArrow().sort_by("file")
    token_offsets = pa.array(
        lengths_to_offsets(shard_stats["n_tokens"].to_numpy())[:-1]
    )
    manifest_df = spark.createDataFrame(
        shard_stats.append_column("start", token_offsets)
    )
    manifest_df.withColumn("dictionary_bytes", F.lit(len(dictionary))).coalesce(
        1
    ).write.parquet(f"{folder}/{_MANIFEST}")
    encoder.release()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its `file`, id range, counts, byte size, token offset and dictionary size."""
    return spark.read.schema(
        f"{_SHARD_SCHEMA}, start long, dictionary_bytes int"
    ).parquet(f"{folder}/{_MANIFEST}")


def read_token_shards(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its global token offset), `n_tokens`, `ids_crc32` and `ids`.

    If `doc_ids` is given, shards are pruned by id range and only the requested documents' frames are read. The job
    fails if a shard is corrupt or was written with a different dictionary.
    """
    manifest_df = read_manifest(spark, folder)
    uri = Location(spark, folder).arrow_uri()
    requested_ids = None if doc_ids is None else np.array(list(doc_ids), np.int64)
    if requested_ids is not None:
        in_range = F.exists(
            F.lit(requested_ids),
            lambda doc_id: doc_id.between(F.col("min_doc_id"), F.col("max_doc_id")),
        )
        manifest_df = manifest_df.where(in_range)
    schema = to_arrow_schema(StructType.fromDDL(_DOCUMENT_SCHEMA))

    def read_shard(shard: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
        token_offsets = shard_offset + lengths_to_offsets(shard.index["n_tokens"])
        indices = np.arange(len(shard.index))
        if requested_ids is not None:
            indices = indices[
                shard.index["has_id"] & np.isin(shard.index["doc_id"], requested_ids)
            ]
        for batch_indices in np.split(
            indices, np.flatnonzero(np.diff(token_offsets[indices] // BATCH_BYTES)) + 1
        ):
            entries = shard.index[batch_indices]
            ids = list(map(shard.ids, entries))
            doc_id = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            columns = [
                doc_id,
                token_offsets[batch_indices],
                list(map(len, ids)),
                list(map(checksum, ids)),
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, [array.astype(np.int32) for array in ids]], schema=schema
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        with fs.open_input_file(f"{root}/{_DICTIONARY}") as file:
            dictionary = file.read()
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{row['file']}") as file:
                yield from read_shard(ShardReader(file, dictionary), row["start"])

    return (
        manifest_df.select("file", "start")
        .repartition(max(manifest_df.count(), 1))
        .mapInArrow(read_partition, _DOCUMENT_SCHEMA)
    )
