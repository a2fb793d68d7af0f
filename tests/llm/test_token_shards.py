"""Check that token shards round-trip the exact IDs produced by the tokenizers library, in order."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.queries import BYTE_TOKENIZER, token_shard_index
from thermowatch.llm.shard_format import ShardReader, write_shard
from thermowatch.llm.token_shards import (
    ShardOptions,
    read_manifest,
    read_token_shards,
    write_token_shards,
)


def reference_token_ids(rows: list[tuple]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for row in rows
    ]


@pytest.fixture(scope="module")
def shards(spark, sample, tmp_path_factory) -> Path:
    shard_dir = tmp_path_factory.mktemp("token shards")
    documents_df = with_conflicting_columns(
        create_dataframe(spark, read_rows(sample)[::-1])
    )
    write_token_shards(
        documents_df,
        str(shard_dir),
        tokenizer_file(BYTE_TOKENIZER),
        ShardOptions(shard_documents=70),
    )
    return shard_dir


def test_shard_index_matches_reference(spark, corpus):
    documents = read_rows(corpus)
    expected = [
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(documents, reference_token_ids(documents))
    ]
    index = token_shard_index(spark, corpus).toArrow().sort_by("start")
    assert_same_rows(index.drop_columns("start"), expected)
    assert index["start"].to_pylist() == [0, *np.cumsum(index["n_tokens"])[:-1]]
    assert index["doc_id"].to_pylist() == [
        None,
        None,
        *sorted(row[0] for row in documents if row[0] is not None),
    ]


def test_token_ids_round_trip_across_multiple_shards(spark, sample, shards):
    rows = read_token_shards(spark, str(shards)).toArrow().sort_by("start")
    assert len(list(shards.glob("shard-*"))) >= 15
    assert rows["ids"].to_pylist() == reference_token_ids(sorted(read_rows(sample)))
    assert rows["start"].to_pylist() == [0, *np.cumsum(rows["n_tokens"])[:-1]]


def test_reads_individual_documents_by_offset(spark, sample, shards):
    expected_documents = [
        row for row in sorted(read_rows(sample)) if row[0] in (3, 777)
    ]
    rows = (
        read_token_shards(spark, str(shards), doc_ids=[777, 3, -1])
        .toArrow()
        .sort_by("doc_id")
    )
    assert rows["ids"].to_pylist() == reference_token_ids(expected_documents)


def test_dictionary_improves_compression_of_unseen_short_documents(
    large_sample, shards, tmp_path
):
    short_documents = [
        row for row in read_rows(large_sample)[5000:] if len(row[1]) < 600
    ]
    documents = [(0, np.array(ids)) for ids in reference_token_ids(short_documents)]
    with (tmp_path / "shard").open("wb") as file:
        size_with_dictionary, size_without_dictionary = (
            write_shard(file, documents, dictionary, 2, 3)["size"].sum()
            for dictionary in ((shards / "dictionary.zstd").read_bytes(), b"")
        )
    assert size_with_dictionary < 0.85 * size_without_dictionary


def test_reader_preserves_32_bit_ids_and_detects_dictionary_mismatch_and_corruption(
    tmp_path,
):
    path = tmp_path / "shard"
    ids = np.array([0, 70_000, 2**31 - 1])
    with path.open("wb") as file:
        (entry,) = write_shard(file, [(None, ids)], b"", 4, 3)
    with path.open("rb") as file:
        assert ShardReader(file, b"").ids(entry).tolist() == ids.tolist()
        with pytest.raises(ValueError, match="another dictionary"):
            ShardReader(file, b"other")
    # Flip one bit to simulate corruption.
    content = bytearray(path.read_bytes())
    content[entry["size"] - 1] ^= 1
    path.write_bytes(content)
    with path.open("rb") as file, pytest.raises(ValueError, match="damaged"):
        ShardReader(file, b"").ids(entry)


def test_refuses_to_overwrite_completed_shards(spark, shards):
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_dataframe(spark, []), str(shards), tokenizer_file(BYTE_TOKENIZER)
        )


@pytest.mark.parametrize(
    ("documents", "words", "trained"),
    [(300, 2000, True), (1, 50_000, True), (8, 0, True), (7, 100, False)],
)
def test_skips_dictionary_only_for_tiny_input_and_records_size_in_manifest(
    spark, tmp_path, documents, words, trained
):
    rows = [(doc_id, generate_text(doc_id, words)) for doc_id in range(documents)]
    write_token_shards(
        create_dataframe(spark, rows), str(tmp_path), tokenizer_file(BYTE_TOKENIZER)
    )
    dictionary_size = (tmp_path / "dictionary.zstd").stat().st_size
    assert {
        row.dictionary_bytes for row in read_manifest(spark, str(tmp_path)).collect()
    } == {dictionary_size}
    assert (dictionary_size > 0) == trained


def test_handles_too_few_documents_for_dictionary_and_empty_input(
    spark, empty_corpus, tmp_path
):
    write_token_shards(
        create_dataframe(spark, [(None, None)]),
        str(tmp_path),
        tokenizer_file(BYTE_TOKENIZER),
    )
    assert [
        tuple(row) for row in read_token_shards(spark, str(tmp_path)).collect()
    ] == [(None, 0, 1, zlib.crc32(bytes(4)), [0])]
    assert token_shard_index(spark, empty_corpus).collect() == []
