"""Allow or block URLs using rule lists, with an inverted index to avoid evaluating every rule on every URL.

A rule can only match a URL that contains all its literal tokens, so it is indexed by the one that is rarest in the
input. A URL's tokens are used to look up a few candidate rules, and only their regular expressions are evaluated.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import WorkerSingleton, add_computed
from thermowatch.llm.columns import sanitise_text

ALLOW, BLOCK = "allow", "block"
# Rules are broadcast, so the total length of their patterns is capped.
MAX_RULE_CHARACTERS = 64 * 2**20

_TOKEN = "[A-Za-z0-9]+"
_SEPARATOR = r"(?:[^A-Za-z0-9]|\A|\Z)"
_SUBDOMAINS = r"(?:[^/?]*?\.)??"
_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A rule matched against an address (a URL's host, path and query). Create with `site_rule` or `pattern_rule`."""

    verdict: str
    text: str
    is_site: bool
    expression: str
    tokens: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {self.text!r} must be {ALLOW!r} or {BLOCK!r}"
            )


def _tokenize(text: str) -> list[str]:
    return [token.lower() for token in re.findall(_TOKEN, text)]


def site_rule(verdict: str, site: str) -> Rule:
    """`example.net/en/` fits that host and its subdomains, if the path starts with `/en/` in just that case."""
    host, slash, path = site.partition("/")
    path_regex = re.escape(slash + path) or r"(?:[/?]|\Z)"
    # The path is a prefix, so a trailing token may match only part of a token in the address.
    complete_tokens = (
        _tokenize(site)[:-1] if re.fullmatch(_TOKEN, path[-1:]) else _tokenize(site)
    )
    return Rule(
        verdict,
        site,
        True,
        f"{_SUBDOMAINS}(?i:{re.escape(host)}){path_regex}",
        tuple(complete_tokens),
    )


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build a rule matching a case-insensitive pattern anywhere in the address.

    `*` matches any characters, and `^` matches one character other than an ASCII letter or digit, or either end of the
    address. A leading `||` anchors to the start of the host or one of its labels, and a trailing `|` to the address end.
    """
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.removeprefix("||").endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    parts = [
        _SEPARATOR.join(map(re.escape, part.split("^"))) for part in body.split("*")
    ]
    parts[-1] += r"\Z" * end_anchored
    gaps = [_SUBDOMAINS if host_anchored else ".*?"] + [".*?"] * (len(parts) - 1)
    # Atomic groups prevent catastrophic backtracking when many wildcards are matched against a long address.
    expression = (
        "(?i:" + "".join(f"(?>{gap}{part})" for gap, part in zip(gaps, parts)) + ")"
    )
    # A literal next to a wildcard or an unanchored end may match only part of a token in the address.
    padded_pattern = (
        ("" if host_anchored else "*") + body + ("" if end_anchored else "*")
    )
    complete_tokens = [
        token.lower()
        for token in re.findall("[A-Za-z0-9*]+", padded_pattern)
        if "*" not in token
    ]
    return Rule(verdict, pattern, False, expression, tuple(complete_tokens))


# Gambling, pharma spam, adult, advertising and link-farm hosts, plus URLs with no prose content.
LOW_VALUE_PATTERNS = tuple(
    pattern_rule(BLOCK, pattern)
    for pattern in (
        "||casino^",
        "-casino.",
        "||poker^",
        "^bets.",
        "^pills.",
        "||viagra^",
        "||adult-x",
        "||porn^",
        "||xxx^",
        "||ads^",
        "||adserver^",
        "||spam^",
        "^link-farm.",
        "/wp-login.php^",
        "/wp-admin/",
        "/cart/add^",
        "^phpsessid=",
        "^jsessionid=",
        "/download/*.exe^",
    )
)


class _RuleIndex:
    """Inverted index of rules in precedence order. Each rule is keyed by one token, or by "" if it has none."""

    def __init__(self, rules: list[tuple], index_tokens: list[str]):
        self._rules = [Rule(*fields) for fields in rules]
        self._compiled: dict[int, re.Pattern] = {}
        self._by_token = defaultdict(list)
        for rule_id, token in enumerate(index_tokens):
            self._by_token[token].append(rule_id)

    def candidates(self, address: str) -> list[int]:
        return sorted(
            rule_id
            for token in {"", *_tokenize(address)}
            for rule_id in self._by_token.get(token, ())
        )

    def first_fit(self, address: str) -> Rule | None:
        for rule_id in self.candidates(address):
            if rule_id not in self._compiled:
                self._compiled[rule_id] = re.compile(
                    self._rules[rule_id].expression, re.ASCII | re.DOTALL
                )
            if self._compiled[rule_id].match(address):
                return self._rules[rule_id]
        return None


def _rarest_tokens(
    pages_df: DataFrame, address: Column, rules: Sequence[Rule]
) -> list[str]:
    """Return each rule's token that occurs in the fewest addresses, breaking ties by the fewest rules."""
    rule_counts = Counter(token for rule in rules for token in set(rule.tokens))
    rule_tokens_df = pages_df.sparkSession.createDataFrame(
        pa.table({"token": pa.array(list(rule_counts), pa.string())})
    )
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(_TOKEN), 0))
    counts_df = (
        pages_df.select(F.explode(tokens).alias("token"))
        .join(F.broadcast(rule_tokens_df), "token")
        .groupBy("token")
        .count()
    )
    address_counts = Counter(dict(counts_df.collect()))
    return [
        min(
            rule.tokens,
            key=lambda token: (address_counts[token], rule_counts[token]),
            default="",
        )
        for rule in rules
    ]


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = LOW_VALUE_PATTERNS,
    default: str = ALLOW,
) -> DataFrame:
    """Add the `host`, `path` and `verdict` of each `url`, along with the matching site `rule` or `pattern`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased; the path runs to the
    next `?` or `#`. Site rules take precedence over patterns, then longer over shorter, then block over allow.
    Unmatched URLs get the `default` verdict, as do URLs that are null or lack `://`, whose host and path are empty.
    Duplicate rows get the same verdict. Long URLs are matched without truncation. Empty input returns no rows.
    """
    if sum(len(rule.text) for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(
            f"the rules have more than {MAX_RULE_CHARACTERS} characters; apply them in several lists"
        )
    rules = sorted(
        rules,
        key=lambda rule: (
            not rule.is_site,
            -len(rule.text),
            rule.verdict == ALLOW,
            rule.text,
        ),
    )
    host, path, query = (
        F.regexp_extract(sanitise_text("url"), _HOST_PATH_QUERY, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    address = F.concat(host, path, query)
    index = WorkerSingleton(
        pages_df.sparkSession,
        _RuleIndex,
        list(map(astuple, rules)),
        _rarest_tokens(pages_df, address, rules),
    )

    def classify_batch(addresses: pa.Array) -> list:
        find_first_match = index.get().first_fit
        matches = [
            find_first_match(address) if address else None
            for address in addresses.to_pylist()
        ]
        return [
            [rule.text if rule and rule.is_site else None for rule in matches],
            [rule.verdict if rule else default for rule in matches],
            [rule.text if rule and not rule.is_site else None for rule in matches],
        ]

    parsed_df = pages_df.withColumns({"host": host, "path": path})
    return add_computed(
        parsed_df,
        "rule string, verdict string, pattern string",
        classify_batch,
        address,
    )
