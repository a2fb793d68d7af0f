"""Deobfuscate identifiers in text, keeping a mapping from each character back to its source offsets.

Homoglyphs are replaced one-to-one through a lookup table, which preserves offsets. The other transducers scan the text
left to right and yield `(start, end, replacement)` edits for invisible characters, spelled-out digits, "at" and "dot".
"""

import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

Edit = tuple[int, int, str]

# Cyrillic and Greek letters, dashes and dots that resemble the corresponding ASCII characters on the following line.
_HOMOGLYPHS = "аеіјорсѕухԁһАВЕІЈКМНОРСЅТХοαινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。"
_HOMOGLYPH_REPLACEMENTS = "aeijopcsyxdhABEIJKMHOPCSTXoaivpuABEZHIKMNOPTYX------."
# Soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"
# The digits from zero to nine in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
# Public email providers.
_MAIL_HOSTS = "aol fastmail gmail gmx googlemail hotmail icloud outlook proton protonmail yahoo yandex zoho".split()
# Words that often appear next to "at" in prose, but rarely in an email address.
_COMMON_WORDS = frozenset(
    """a account address all an and any are available be download find first follow found her here him his home is it
    its last least live look looked looking looks me meet met more most my night noon now once online or our out page
    register see site some that the their them there these this those up us visit was website were work worked working
    works you your""".split()
)


def _build_ascii_map() -> dict[str, str]:
    """Map the listed homoglyphs, digits in any script, and full-width, circled or styled forms to ASCII."""
    allowed_chars = set(string.ascii_letters + string.digits + "@._%+-()[] ")
    mapping = {}
    for character in map(chr, range(0x80, 0x20000)):
        normalized = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if normalized in allowed_chars:
            mapping[character] = normalized
    return mapping | dict(zip(_HOMOGLYPHS, _HOMOGLYPH_REPLACEMENTS, strict=True))


def _character_class(characters: Iterable[str]) -> str:
    codes = set(map(ord, characters))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    return (
        "["
        + "".join(
            f"{chr(start)}-{chr(end)}" for start, end in zip(range_starts, range_ends)
        )
        + "]"
    )


def _bracketed(pattern: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?:{pattern}) ?[\])}}>] {{0,2}}"


_ASCII_MAP = _build_ascii_map()
# Lookup table from code point to ASCII replacement, or zero if unmapped. Extends one entry past the last homoglyph.
_ASCII_CODES = np.zeros(max(map(ord, _ASCII_MAP)) + 2, np.uint8)
_ASCII_CODES[list(map(ord, _ASCII_MAP))] = list(map(ord, _ASCII_MAP.values()))
_DIGITS = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}

_OBFUSCATED_CHAR = _character_class([*_ASCII_MAP, *_INVISIBLE])
_DIGIT_NAME = f"(?:{'|'.join(_DIGITS)})"
_DOT = "(?:" + _bracketed(r"dot|\.") + "| dot |_dot_)"
_AT = "(?:" + _bracketed("at|@") + "|_at_)"
_LOOSE_AT = "(?: @ ?|@ |(?-i: AT ))"
_MAIL_HOST = rf"(?:{'|'.join(_MAIL_HOSTS)})\."
_NUMERAL = rf"(?:{_DIGIT_NAME}|[0-9]++)\b"

_INVISIBLE_RUNS = regex.compile(f"[{_INVISIBLE}]+")
_NUMBERS = regex.compile(
    rf"(?i)\b(?:plus )?{_NUMERAL}(?:(?:{_DOT}|[ (),.-]{{1,3}}){_NUMERAL}){{3,}}+"
)
_NUMBER_PARTS = regex.compile(
    rf"(?i)plus |\b({_DIGIT_NAME})\b(?:,? (?={_DIGIT_NAME}\b))?"
)
_OBFUSCATED_SEPARATORS = regex.compile(
    rf"(?i)(?<=[a-z0-9])(?:{_AT}|(?<loose>{_LOOSE_AT}|(?<bare> at ))|(?<dot>{_DOT}))(?=[a-z0-9])"
)
_MAILBOX_BEFORE = regex.compile(r"(?ir)[a-z0-9._%+-]{0,64}")
_LABEL_AFTER = regex.compile(r"(?i)[a-z0-9-]{0,63}")
_LIKELY_EMAIL_DOMAIN = regex.compile(
    rf"(?i){_MAIL_HOST}|[a-z0-9.-]{{1,253}}+{_DOT}[a-z0-9]"
)

# Prefilter that matches every text with spelled-out digits or separators, in regex syntax that Arrow supports.
_SPELLED_HINT = rf"(?i:{_DOT}|{_AT}|{_LOOSE_AT}| at {_MAIL_HOST}|\b{_DIGIT_NAME}[ (),.0-9-]+{_DIGIT_NAME}\b)"


def look_alikes(text: str) -> str:
    """Replace each homoglyph in the text with its ASCII equivalent."""
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ascii_codes = _ASCII_CODES.take(codes, mode="clip")
    return (codes * (ascii_codes == 0) + ascii_codes).tobytes().decode("utf-32-le")


def may_match_after_deobfuscation(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the texts that deobfuscation may change and that may then match `pattern`."""
    mask = np.array(
        pc.match_substring_regex(texts, f"{_OBFUSCATED_CHAR}|{_SPELLED_HINT}")
    )
    normalized = pa.array(
        map(look_alikes, texts.filter(mask).to_pylist()), pa.large_string()
    )
    visible = pc.replace_substring_regex(normalized, _INVISIBLE_RUNS.pattern, "")
    mask[mask] = pc.match_substring_regex(visible, f"{pattern}|{_SPELLED_HINT}")
    return mask


def invisibles(text: str) -> Iterator[Edit]:
    for match in _INVISIBLE_RUNS.finditer(text):
        yield *match.span(), ""


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits converting digit names to digits, only in runs of four or more numerals with at least two names."""
    for number in _NUMBERS.finditer(text):
        parts = list(_NUMBER_PARTS.finditer(text, *number.span()))
        if sum(bool(part[1]) for part in parts) >= 2:
            for part in parts:
                yield *part.span(), (
                    _DIGITS.get(part[1].lower(), part[0]) if part[1] else "+"
                )


def _is_email_separator(text: str, start: int, end: int, is_bare: bool) -> bool:
    """Return whether an "at" or "@" delimited only by spaces looks like part of an email address rather than prose.

    A bare "at" also requires a domain that has an obfuscated dot or belongs to a known email provider.
    """
    adjacent_words = (
        _MAILBOX_BEFORE.match(text, 0, start)[0].lower(),
        _LABEL_AFTER.match(text, end)[0].lower(),
    )
    return _COMMON_WORDS.isdisjoint(adjacent_words) and (
        not is_bare or bool(_LIKELY_EMAIL_DOMAIN.match(text, end))
    )


def spelled_signs(text: str) -> Iterator[Edit]:
    for match in _OBFUSCATED_SEPARATORS.finditer(text):
        if not match["loose"] or _is_email_separator(
            text, *match.span(), bool(match["bare"])
        ):
            yield *match.span(), "." if match["dot"] else "@"


class _EditedText:
    """Text with edits applied, tracked as segments that were either copied from the source or replaced."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        segments, self._starts, self._origins = [], [], []
        source_offset = output_offset = 0
        for start, end, replacement in [*edits, (len(source), len(source), "")]:
            for segment, origin in (
                (source[source_offset:start], (source_offset, None)),
                (replacement, (start, end)),
            ):
                if segment:
                    segments.append(segment)
                    self._starts.append(output_offset)
                    self._origins.append(origin)
                    output_offset += len(segment)
            source_offset = end
        self.text = "".join(segments)

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at `position`."""
        segment_index = bisect_right(self._starts, position) - 1
        start, end = self._origins[segment_index]
        source_offset = start + position - self._starts[segment_index]
        return (source_offset, source_offset + 1) if end is None else (start, end)


class Deobfuscated:
    """Deobfuscated text, with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._steps = look_alikes(source), []
        for transducer in (invisibles, spelled_digits, spelled_signs):
            self._steps.append(_EditedText(self.text, transducer(self.text)))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of `text` back to the corresponding span of the source."""
        for step in reversed(self._steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        return start, end
