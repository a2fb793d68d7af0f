"""Test benchmark decontamination against a brute-force search of every window at every position."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    ascii_lower,
    create_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm import decontamination
from thermowatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contamination,
)
from thermowatch.llm.queries import benchmark_contamination
from thermowatch.llm.words import ALPHANUMERIC, Words

QUESTION = generate_text(1, 14).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[2:12])),
    (2, "Größe, 42?"),
    (2, "again again"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
]
DOCUMENTS = [
    (1, "é " + "--".join(QUESTION[:10]).upper() + " end"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:])),
    (4, f"{' '.join(QUESTION)} and größe 42; a nameless item"),
    (5, "GRÖSSE 42 GRÖßE 42"),
    (6, None),
]


def reference_contamination(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize_words(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    windows = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            windows[words[start : start + 10]].add(item_id)
    rows, sizes = [], set(map(len, windows))
    for doc_id, words in ((row[0], tokenize_words(row[1])) for row in documents):
        spans = [
            (start, start + size)
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        spans = [(start, end) for start, end in spans if words[start:end] in windows]
        matched_ids = {
            item for start, end in spans for item in windows[words[start:end]]
        } - {None}
        hit_positions = {position for span in spans for position in range(*span)}
        rows.append(
            (doc_id, len(words), len(hit_positions), sorted(map(str, matched_ids)))
        )
    return rows


def test_report_matches_reference(spark, corpus):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(
            read_rows(corpus), read_rows(corpus, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    report = benchmark_contamination(spark, corpus).toArrow()
    assert_same_rows(report.drop_columns("spans"), expected)
    assert (
        list(map(bool, report["spans"].to_pylist()))
        == report["contaminated"].to_pylist()
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 400], ids=["one scan", "several scans"]
)
def test_handles_short_items_and_duplicate_or_null_item_ids(spark, broadcast_bytes):
    documents = DOCUMENTS + make_edge_case_documents()
    result_df = find_contamination(
        create_dataframe(spark, documents),
        create_dataframe(spark, BENCHMARK_ITEMS, "benchmark"),
        10,
        broadcast_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").toArrow(),
        reference_contamination(documents, BENCHMARK_ITEMS),
    )


def test_hash_collision_is_not_a_match():
    words = Words(pa.array(["left right"]), ALPHANUMERIC)
    hashes = np.repeat(words.phrase_hashes(*words.windows(1)), 2)
    phrases = [b"other", b"wrong", b"another", b"right"]
    windows = pa.table(
        {"hash": hashes, "phrase": phrases, "size": [1] * 4, "item_id": list("abcd")}
    )
    hit_mask, item_ids = decontamination._BenchmarkWindowIndex(windows).scan(words)
    assert (hit_mask.tolist(), item_ids.to_pylist()) == ([False, True], [["d"]])


def test_removes_contaminated_spans_or_documents(spark):
    docs = with_conflicting_columns(create_dataframe(spark, DOCUMENTS))
    benchmark_df = with_conflicting_columns(
        create_dataframe(spark, BENCHMARK_ITEMS, "benchmark")
    )
    clean_rows = [row for row in DOCUMENTS if row[0] not in (1, 4)]
    filtered_df = drop_contaminated(docs, benchmark_df)
    redacted_df = remove_contamination(docs, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text").toArrow(), clean_rows)
    assert_same_rows(
        redacted_df.select("doc_id", "text").toArrow(),
        [*clean_rows, (1, "é  end"), (4, " and ; a ")],
    )
    assert_conflicting_columns_preserved(
        find_contamination(docs, benchmark_df), "n_words", "spans", "item_ids"
    )


def test_handles_empty_corpus_and_empty_benchmark(spark, empty_corpus):
    assert benchmark_contamination(spark, empty_corpus).collect() == []
    assert drop_contaminated(
        create_dataframe(spark, DOCUMENTS), create_dataframe(spark, [], "benchmark")
    ).count() == len(DOCUMENTS)
