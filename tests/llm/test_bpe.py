"""Test encoding and decoding against the `tokenizers` library, and the backtracking encoder against naive BPE."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm.backtracking import BacktrackingEncoder
from thermowatch.llm.bpe import decode_documents, encode_documents
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip

FRAGMENTS = [
    *"aeinst  \n\t\r\x0b\x1c\x00'.!07ÉßİΣς東한\u0301\u0085\u00a0\u1680\u180e\u2003\u205f\u3000\u200b\U0001f600",
    *(
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "aaaaaaa",
        "......",
        "ing",
    ),
    "\u1112\u1161",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    random_chars = [
        chr(code)
        for code in rng.sample(range(0x20000), 3000)
        if not 0xD800 <= code < 0xE000
    ]
    return [
        "".join(
            rng.choices(FRAGMENTS + rng.sample(random_chars, 5), k=rng.randint(0, 30))
        )
        for _ in range(count)
    ]


def apply_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        index = min(candidates)[1]
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_backtracking_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    merge_ids = [tuple(map(tokens.index, (*pair, "".join(pair)))) for pair in merges]
    encoder = BacktrackingEncoder({"a": 0, "b": 1, "c": 2}, merge_ids)
    for word in ("".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(100)):
        assert [tokens[token] for token in encoder.encode(word)] == apply_merges(
            word, merges
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_library_on_edge_case_texts(spark, name):
    path = tokenizer_file(name)
    texts = generate_random_texts(4000)
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    result = decode_documents(
        encode_documents(create_dataframe(spark, list(enumerate(texts))), path), path
    )
    result = result.toArrow().sort_by("doc_id")
    assert result["ids"].to_pylist() == expected_ids
    assert result["decoded"].to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert name == WORD_TOKENIZER or result["decoded"].to_pylist() == texts


def test_report_matches_library(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = []
    for doc_id, text, *_ in read_rows(corpus):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_same_rows(bpe_round_trip(spark, corpus).toArrow(), expected)


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    cases = [None, [], [64, None, -1, 99_999, 65], [127]]
    df = spark.createDataFrame(list(enumerate(cases)), "n int, ids array<int>")
    decoded = decode_documents(df.coalesce(1), tokenizer_file(BYTE_TOKENIZER)).collect()
    assert [row.decoded for row in sorted(decoded)] == ["", "", "ab", "\ufffd"]


def test_handles_conflicting_columns_and_empty_corpus(spark, empty_corpus):
    path = tokenizer_file(WORD_TOKENIZER)
    result_df = decode_documents(
        encode_documents(
            with_conflicting_columns(create_dataframe(spark, [(1, "a")])), path
        ),
        path,
    )
    assert_conflicting_columns_preserved(result_df, "ids", "n_tokens", "decoded")
    assert bpe_round_trip(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("part", "option"),
    [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")],
)
def test_rejects_unsupported_tokenizer_options(spark, tmp_path, part, option):
    spec = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8"))
    spec[part][option] = True
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="changed.json"):
        encode_documents(create_dataframe(spark, []), str(tmp_path / "changed.json"))
