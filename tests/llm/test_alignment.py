"""Test alignments against a token-by-token reference built on the tokenizer libraries. All texts are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from thermowatch.llm import alignment
from thermowatch.llm.alignment import (
    add_groups,
    align_and_score,
    align_tokens,
    count_links,
    score_links,
)
from thermowatch.llm.merge_path import search_diagonals, find_overlaps
from thermowatch.llm.pieces import tokenizer_file
from thermowatch.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    token_alignments,
)

END_OFFSETS_STRATEGY = st.sets(st.integers(1, 59)).map(lambda ends: [*sorted(ends), 60])


def get_tokenizer_paths() -> tuple[str, str]:
    return tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def compute_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer, model = libraries()
    byte_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    piece_ids = model.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(piece_ids, map(model.id_to_piece, piece_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    end_offsets = list(accumulate(map(len, byte_encoding.tokens))), list(
        accumulate(map(len, pieces))
    )
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((byte_encoding.ids, piece_ids)):
        group_index = 0
        for token, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(token)
            group_index += end in shared_boundaries
    return groups


def count_group_links(groups: list[tuple]) -> Counter:
    links = Counter()
    for a, b in groups:
        links.update(
            {
                (x, y): m * n
                for x, m in Counter(a).items()
                for y, n in Counter(b).items()
            }
        )
    return links


def reference_alignment(documents: list[tuple]) -> list[tuple]:
    aligned = [
        (row[0], groups, count_group_links(groups))
        for row in documents
        for groups in [compute_alignment_groups(row[1])]
    ]
    counts = Counter(pair for _, _, links in aligned for pair in links)
    max_counts = defaultdict(int)
    rows = []
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
        )
        n_best = sum(
            n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * counts[pair] for pair, n in links.items())
        rows.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return rows


def make_edge_case_texts() -> list[tuple]:
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x00",
        "\ufeff",
        "\ufffd",
    ]
    fragments += [
        "'s",
        ".",
        ";",
        ",",
        "?",
        "the",
        "word",
        "É",
        "e\u0301",
        "東京",
        "\U0001f600",
        "42",
    ]
    fragments += ["<s>", "<unk>", "<0x41>", "<|endoftext|>"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    return list(
        enumerate(
            [
                *texts,
                *fragments,
                "a▁b",
                "▁",
                " " * 70,
                "." * 5000,
                "ha" * 3000,
                "0" * 999,
            ]
        )
    )


def test_report_matches_reference(spark, corpus):
    assert_same_rows(
        token_alignments(spark, corpus).toArrow(),
        reference_alignment(read_rows(corpus)),
    )


@pytest.mark.parametrize("pairs_that_fit", [10**6, 30])
def test_edge_case_texts_match_reference_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, pairs_that_fit
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs_that_fit)
    monkeypatch.setattr(alignment, "HELD_PAIRS", pairs_that_fit)
    documents = make_edge_case_texts() + [(None, "twice"), (None, "twice"), (0, None)]
    corpus_dir = write_corpus(tmp_path, documents=documents)
    assert_same_rows(
        token_alignments(spark, corpus_dir).toArrow(), reference_alignment(documents)
    )


@given(END_OFFSETS_STRATEGY, END_OFFSETS_STRATEGY, st.integers(1, 9))
def test_merge_path_finds_all_overlaps_and_groups_for_any_chunk_size(a, b, steps):
    expected = [
        (i, j, sum(boundary <= max(start_a, start_b) for boundary in set(a) & set(b)))
        for i, (start_a, end_a) in enumerate(pairwise([0, *a]))
        for j, (start_b, end_b) in enumerate(pairwise([0, *b]))
        if max(start_a, start_b) < min(end_a, end_b)
    ]
    assert list(zip(*find_overlaps(np.array(a), np.array(b), steps))) == expected
    merged = sorted([(end, "a") for end in a] + [(end, "b") for end in b])
    split_points = search_diagonals(
        np.array(a), np.array(b), np.arange(len(merged) + 1)
    )
    assert split_points.tolist() == list(
        accumulate((side == "a" for _, side in merged), initial=0)
    )


def test_add_groups_matches_reference(spark):
    documents = [
        (1, generate_text(1, 30)),
        (2, None),
        (3, "a▁b"),
        (4, "\U0001f600 東京"),
    ]
    rows = (
        add_groups(
            align_tokens(create_dataframe(spark, documents), *get_tokenizer_paths())
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.groups)) for row in rows] == [
        compute_alignment_groups(text) for _, text in documents
    ]


def test_unseen_pairs_do_not_contribute_to_scores(spark):
    seen_df, unseen_df = (
        align_tokens(
            create_dataframe(spark, [(1, text), (2, text)]), *get_tokenizer_paths()
        )
        for text in ("the", "the dog the")
    )
    assert {
        (row.n_links, row.n_best, row.count_sum)
        for row in score_links(unseen_df, count_links(seen_df)).collect()
    } == {(3, 2, 4)}


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="every byte"):
        align_tokens(
            create_dataframe(spark, []),
            tokenizer_file(WORD_TOKENIZER),
            get_tokenizer_paths()[1],
        )


def test_preserves_conflicting_columns(spark):
    assert_conflicting_columns_preserved(
        align_and_score(
            with_conflicting_columns(create_dataframe(spark, [(1, None)])),
            *get_tokenizer_paths(),
        )
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert token_alignments(spark, empty_corpus).collect() == []
