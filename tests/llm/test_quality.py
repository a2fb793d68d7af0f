"""Test quality metrics and boilerplate removal against a Python reference and hand-computed cases."""

import re
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from thermowatch.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_quality_documents,
)
from thermowatch.llm.queries import document_quality


def reference_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def normalise_lines(text: str) -> list[tuple]:
    return [
        tuple(words)
        for words in map(split_words, re.sub("[0-9]+", "0", text.lower()).split("\n"))
        if words
    ]


def get_prefix_and_suffix(line: tuple) -> tuple:
    size = max(min(len(line) // 2, 5), 1)
    return (line[:size], ...), (..., line[-size:])


def test_report_matches_reference(spark, corpus):
    documents = [
        (doc_id, text or "", source) for doc_id, text, _, source in read_rows(corpus)
    ]
    texts_by_host = defaultdict(set)
    inverted_index = defaultdict(set)
    for _, text, source in documents:
        for line in normalise_lines(text):
            texts_by_host[source].add(text)
            for fragment in (line, *get_prefix_and_suffix(line)):
                inverted_index[source, fragment].add(text)

    @cache
    def is_original(text: str, source: str) -> bool:
        lines = normalise_lines(text)
        unique_lines = [
            line
            for line in lines
            if all(
                len(inverted_index[source, affix]) == 1
                for affix in get_prefix_and_suffix(line)
            )
        ]
        return sum(map(len, unique_lines)) > 0.15 * sum(map(len, lines))

    def is_boilerplate(line: tuple, text: str, source: str) -> bool:
        original_flags = [
            is_original(matching_text, source)
            for matching_text in inverted_index[source, line]
        ]
        threshold = 4 if len(line) > 2 else max(4, len(texts_by_host[source]) / 100)
        return sum(original_flags) + (not all(original_flags)) > threshold and (
            is_original(text, source) or fmean(original_flags) > 0.1
        )

    expected = []
    for doc_id, text, source in documents:
        removed_word_counts = [
            len(line)
            for line in normalise_lines(text)
            if is_boilerplate(line, text, source)
        ]
        n_words, *other_metrics, failed = reference_quality_metrics(text)
        is_kept = not failed and 100 * (n_words - sum(removed_word_counts)) >= max(
            2000, 30 * n_words
        )
        expected.append(
            (
                doc_id,
                n_words,
                *other_metrics,
                failed,
                is_kept,
                len(removed_word_counts),
                sum(removed_word_counts),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(document_quality(spark, corpus).toArrow(), expected)


def test_documents_at_quality_thresholds(spark):
    repeated_phrase = generate_text(1, 9)
    texts = [
        generate_text(2, 19),
        generate_text(3, 20),
        f"{repeated_phrase} {generate_text(4, 42)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(5, 41)} {repeated_phrase}",
    ]
    texts += ["a " * 8, "a " * 9, "x\n \nx\n \nx \n#é\U0001f600|"]
    quality_df = evaluate_quality(create_dataframe(spark, list(enumerate(texts))))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert [reference_quality_metrics(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assert_same_rows(
        quality_df.select(columns).toArrow(),
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_lines_are_counted_per_host_over_distinct_texts(spark):
    def make_pages(host: str | None, doc_ids: range, footer: str = "") -> list[tuple]:
        return [
            (doc_id, generate_text(doc_id, 25) + footer.format(doc_id), "en", host)
            for doc_id in doc_ids
        ]

    unchanged_rows = [
        *make_pages("at the limit", range(10, 14), "\nPage {} of the site"),
        *make_pages("large", range(20, 25), "\nPage {} of the site"),
        *make_pages("large", range(25, 70)),
        *[(70, generate_text(70, 25), "en", "copies")] * 9,
    ]
    boilerplate_rows = [
        *make_pages(None, range(3), "\nPage {} of the site"),
        *make_pages(None, range(3, 5), "\n page {}  OF the site\r"),
    ]
    too_short_row = (80, f"{generate_text(80, 19)}\npage 1 of the site", "en", None)
    documents_df = with_conflicting_columns(
        create_dataframe(spark, [*unchanged_rows, *boilerplate_rows, too_short_row])
    )
    filtered_df = filter_quality_documents(
        documents_df, rules=QualityRules(max_line_percent=10)
    )
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source").toArrow(),
        unchanged_rows + make_pages(None, range(5)),
    )


def test_removes_rare_footers_but_keeps_rare_short_lines_on_large_host(spark):
    removed_suffixes = ["\nAll rights reserved."] * 5 + ["\nHome"] * 11
    retained_suffixes = (
        ["\nSee you next week."] * 4 + ["\nOf course."] * 10 + [""] * 970
    )
    documents = [
        (doc_id, generate_text(doc_id, 25) + suffix, "en", "large")
        for doc_id, suffix in enumerate(removed_suffixes + retained_suffixes)
    ]
    expected = [
        (doc_id, generate_text(doc_id, 25) + suffix)
        for doc_id, suffix in enumerate(
            [""] * len(removed_suffixes) + retained_suffixes
        )
    ]
    assert_same_rows(
        filter_quality_documents(create_dataframe(spark, documents))
        .select("doc_id", "text")
        .toArrow(),
        expected,
    )


def test_plan_has_no_python_udfs_and_filter_does_not_recompute_metrics(
    spark, sample, capsys
):
    document_quality(spark, sample).where("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert plan.count("[#*$%&|<>]") == 1


def test_conflicting_columns_and_empty_table(spark, empty_corpus):
    assert_conflicting_columns_preserved(
        evaluate_quality(with_conflicting_columns(create_dataframe(spark, [(1, "a")]))),
        "n_words",
        "kept",
        "clean_text",
    )
    assert document_quality(spark, empty_corpus).collect() == []
