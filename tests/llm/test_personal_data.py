"""Test PII detection and masking. All addresses and numbers here are synthetic."""

import hashlib
import re
import time
import timeit
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from thermowatch.llm import personal_data
from thermowatch.llm.deobfuscation import Deobfuscated
from thermowatch.llm.personal_data import find_personal_data, mask_personal_data
from thermowatch.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (_é\U0001f600\u200b５",
    "0",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "11111111",
    " dot ",
    "[at]",
    " one",
]


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_terms = [
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    ]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return (
            14 <= len(digits) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(text: str) -> list[tuple]:
    return personal_data._find_batch_spans(pa.array([text]))[0][0]


def test_report_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text, *_ in read_rows(corpus):
        spans = reference_pii_spans(text or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    assert_same_rows(personal_data_spans(spark, corpus).toArrow(), expected)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_unobfuscated_spans_match_reference(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.4",
        "+1 (555) 010-9999.",
    ],
)
def test_matches_are_leftmost_and_never_retried(text):
    assert [span[:3] for span in find_pii_spans(text)] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(at)example.com"),
        ("email", "JANE AT EXAMPLE.COM"),
        ("email", "jane @ example[.]com"),
        ("email", "jane @example.com"),
        ("email", "jane@ example.com"),
        ("email", "john at gmail.com"),
        ("email", "jane [at] example [dot] museum"),
        ("email", "j\u0430ne\uff20ex\u200bample\uff0ec\u043em"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 1111"),
        ("phone", "plus one five five five zero one zero nine nine nine nine"),
        ("phone", "Five-Five-Five, zero one zero, nine nine nine nine"),
        ("phone", "null eins sieben eins zwei drei vier fünf sechs acht"),
        ("phone", "+\u0661 \u0665\u0665\u0665 010\u20119999"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguised):
    prefix = "\U0001f600 so\u200bft one two three four: "
    assert find_pii_spans(f"{prefix}{disguised}; bye") == [
        (kind, len(prefix), len(prefix) + len(disguised), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet @ 5.30",
        "one two three four",
        "a polka dot tie at noon",
        "Привет, как дела?",
        "look at the dot com bubble",
        "We met AT noon.Then we left",
        "Doors open AT eight.We start later",
        "sign up at gmail.com",
        "follow @example.com for news",
        "she laughed at polka dot ties",
        "LOOK AT EXAMPLE.COM",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None)
def test_source_spans_are_ordered_and_non_overlapping(text):
    deobfuscated = Deobfuscated(text)
    offsets = [
        offset
        for position in range(len(deobfuscated.text))
        for offset in deobfuscated.source_span(position, position + 1)
    ]
    assert offsets == sorted(offsets) and all(
        0 <= offset <= len(text) for offset in offsets
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "one ", "a dot ", "a at ", "+1 (", "x@", "5 "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start = time.process_time()
    find_pii_spans(unit * 100_000 + " @ ５")
    assert time.process_time() - start < 15


def test_detects_all_obfuscation_combinations_with_exact_spans(sample):
    at_variants = [
        " [at] ",
        "(at)",
        "_at_",
        " AT ",
        " @ ",
        " @",
        "@ ",
        "\uff20",
        " at ",
    ]
    separator_pairs = product(at_variants, [" dot ", "[.]", "_dot_", "."])
    addresses = [
        f"jane{dot}doe{at}{host}{dot}com"
        for at, dot in separator_pairs
        for host in ("gmail", "gm\u0430il")
    ]
    texts = [text for _, text, *_ in read_rows(sample) if not find_pii_spans(text)]
    for text, address in zip(texts, addresses):
        assert find_pii_spans(f"{text} {address} {text}") == [
            ("email", len(text) + 1, len(text) + 1 + len(address), True)
        ]


def test_cyrillic_scan_time_is_comparable_to_latin():
    def measure_seconds_per_byte(alphabet: str) -> float:
        texts = pa.array(
            [f"{generate_text(seed, 500, alphabet)} 2024" for seed in range(200)]
        )
        return (
            min(
                timeit.repeat(
                    lambda: personal_data._find_batch_spans(texts),
                    number=1,
                    timer=time.process_time,
                )
            )
            / texts.nbytes
        )

    assert measure_seconds_per_byte("абвгдеорсух") < 3 * measure_seconds_per_byte(
        "abvgdeorsuh"
    )


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        ("mail jane at example dot com or 192.0.2.17!", "mail [EMAIL] or [IP]!"),
        ("é root@192.0.2.17, 4111-1111-1111-1111", "é [EMAIL], [CARD]"),
        *((text, text) for text in ("4111-1111-1111-1112", "", None)),
    ]
    documents_df = with_conflicting_columns(
        create_dataframe(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    masked_df = mask_personal_data(documents_df)
    assert masked_df.columns == documents_df.columns
    assert [row.text for row in sorted(masked_df.collect())] == [
        expected for _, expected in cases
    ]
    assert_conflicting_columns_preserved(find_personal_data(documents_df), "spans")


def test_empty_table(spark, empty_corpus):
    assert personal_data_spans(spark, empty_corpus).collect() == []
