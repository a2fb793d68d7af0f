"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs on the original text and again after `deobfuscation`, with spans mapped back to source offsets. An Arrow
prefilter selects the texts that could contain an identifier; only those are scanned in Python. No shuffle is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import add_computed
from thermowatch.llm.columns import temp_column_name
from thermowatch.llm.deobfuscation import Deobfuscated, may_match_after_deobfuscation


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


# Pattern and validator for each PII kind. (*SKIP) does not affect the matches: it keeps the search linear on long runs
# of letters or digits, where an attempt that fails at the first character would also fail at every later one.
_DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)

# An address that could be ordinary prose must end in a common or two-letter TLD, all lowercase or all uppercase.
_PROSE_PATTERN = regex.compile(r"[\w.@+-]*+ [\w.@+ -]*+")
_TOP_LEVEL_DOMAINS = "app|biz|com|dev|edu|email|gov|info|int|mil|name|net|online|org|pro|site|tech|xyz|[a-z][a-z]"
_PLAUSIBLE_DOMAIN = regex.compile(
    rf"\.(?:{_TOP_LEVEL_DOMAINS}|{_TOP_LEVEL_DOMAINS.upper()})$"
)
_NAMED_DOMAIN = regex.compile(r"\.[A-Za-z]{2,}$")
# Prefilter pattern: every identifier contains a match.
_IDENTIFIER_HINT = r"@|[0-9](?:\.[0-9]+){3}|(?:[0-9][ ().-]*){10}"
_NUMBER = regex.compile(r"(?<![+0-9])[0-9](?:[ ().-]{0,2}[0-9]++)++")


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_deobfuscated_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Find identifiers in the deobfuscated text and return their spans as source offsets."""
    deobfuscated = Deobfuscated(text)
    identifiers = []
    for kind, *span in _find_identifiers(deobfuscated.text):
        start, end = deobfuscated.source_span(*span)
        domain_pattern = (
            _PLAUSIBLE_DOMAIN
            if _PROSE_PATTERN.fullmatch(text, start, end)
            else _NAMED_DOMAIN
        )
        if kind != "email" or domain_pattern.search(deobfuscated.text, *span):
            identifiers.append((kind, start, end))
    # Treat a phone-length number with spelled-out digits as a phone number, even without a leading plus.
    matched_ends = {end for _, _, end in identifiers}
    for number in _NUMBER.finditer(deobfuscated.text):
        start, end = deobfuscated.source_span(*number.span())
        if (
            _is_phone(number[0])
            and end not in matched_ends
            and any(map(str.isalpha, text[start:end]))
        ):
            identifiers.append(("phone", start, end))
    return identifiers


def _spans_by_text(texts: pa.Array) -> Iterator[tuple[int, str, list[_Span]]]:
    """Yield the row index, text and sorted spans for each text in the batch that contains PII."""
    may_be_plain = np.asarray(pc.match_substring_regex(texts, "[0-9@]"))
    may_be_obfuscated = may_match_after_deobfuscation(texts, _IDENTIFIER_HINT)
    for row in np.flatnonzero(may_be_plain | may_be_obfuscated):
        text = texts[row].as_py()
        plain_matches = set(_find_identifiers(text))
        matches = (
            plain_matches.union(_find_deobfuscated_identifiers(text))
            if may_be_obfuscated[row]
            else plain_matches
        )
        spans = [_Span(*match, match not in plain_matches) for match in matches]
        if spans:
            yield row, text, sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
            )


def _find_batch_spans(texts: pa.Array) -> list:
    spans_by_row = {row: spans for row, _, spans in _spans_by_text(texts)}
    return [[spans_by_row.get(row, []) for row in range(len(texts))]]


def _mask(texts: pa.Array) -> list:
    masked = [None] * len(texts)
    for row, text, spans in _spans_by_text(texts):
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        masked[row] = "".join(parts) + text[cursor:]
    return [masked]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `disguised` (obfuscation) flag of each identifier.

    Each kind is matched left to right without overlap. A match that fails validation (IP: octets up to 255; card: 14
    to 19 digits and a Luhn check; phone: 10 to 15 digits) is dropped without trying a shorter match. Deobfuscation only
    adds spans, and spans of different kinds may overlap. Spans are sorted by start offset, then in `KINDS` order. Null
    and empty texts have no spans, duplicate rows get identical spans, and runtime is linear in text length. Empty
    input returns no rows.
    """
    return add_computed(
        documents,
        "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>",
        _find_batch_spans,
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans merge into the first span's placeholder. Null texts, texts without PII and other columns are
    unchanged.
    """
    masked_col = temp_column_name()
    masked_df = add_computed(documents, f"{masked_col} string", _mask)
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)
