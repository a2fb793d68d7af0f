"""Left-to-right byte-pair encoding (BPE) of a word, using backtracking instead of applying the merges in order.

Two tokens are compatible if their concatenation encodes to exactly those two tokens. A word's encoding is the unique
tokenization in which all adjacent tokens are compatible, so the encoder tries the longest match at each position first
and backtracks when no candidate is compatible. The tokens up to any position are the unique encoding of that prefix, so
each position is reached at most once and the running time is linear in the word length.
"""

from array import array
from collections.abc import Iterable

import ahocorasick

# Sentinel for a missing token, greater than any rank. A pair of ranks is packed as left * _NO_TOKEN + right.
_NO_TOKEN = 2**24
_PAIR_TABLE_SIZE = 524_287


class BacktrackingEncoder:
    """BPE encoder built from single-character symbol ids and ordered (left id, right id, merged id) merges.

    Tokens are identified internally by rank: base symbols come first, and each merged token ranks after both its parts.
    """

    def __init__(self, symbols: dict[str, int], merges: Iterable[tuple[int, int, int]]):
        token_texts = list(symbols)
        self._ids = array("i", symbols.values())
        self._left_parts, self._right_parts = (
            array("i", [_NO_TOKEN] * len(symbols)) for _ in range(2)
        )
        self._merged: dict[int, int] = {}
        ranks = {token_id: rank for rank, token_id in enumerate(self._ids)}
        used_ids = set()
        for left, right, merged in merges:
            used_ids |= {left, right}
            # Skip unreachable merges, whose parts can never be adjacent.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                if merged in used_ids:
                    raise ValueError(
                        f"token {merged} is used in a merge before the one that makes it"
                    )
                ranks[merged] = self._merged[ranks[left] * _NO_TOKEN + ranks[right]] = (
                    len(self._ids)
                )
                self._ids.append(merged)
                self._left_parts.append(ranks[left])
                self._right_parts.append(ranks[right])
                token_texts.append(token_texts[ranks[left]] + token_texts[ranks[right]])

        rank_by_text = {text: rank for rank, text in enumerate(token_texts)}
        self._lengths = array("i", map(len, token_texts))
        self._next_shorter = array("i")
        for text in token_texts:
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._next_shorter.append(
                next(
                    (rank_by_text[p] for p in prefixes if p in rank_by_text), _NO_TOKEN
                )
            )
        # Direct-mapped cache of compatibility checks. Each slot holds a pair key, negated if the pair is incompatible.
        self._pair_table = array("q", [0]) * _PAIR_TABLE_SIZE
        # Aho-Corasick reports match end positions, so reverse both tokens and input to get token start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, rank in rank_by_text.items():
            self._automaton.add_word(text[::-1], rank)
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing boundary merges in reverse order."""
        rank_limit = _NO_TOKEN
        while self._merged.get(left * _NO_TOKEN + right, _NO_TOKEN) >= rank_limit:
            if left > right:
                left, rank_limit = self._right_parts[left], left
            else:
                # When the same merge applies at two positions, the leftmost takes priority.
                right, rank_limit = self._left_parts[right], right + 1
            if left == _NO_TOKEN or right == _NO_TOKEN:
                return True
        return False

    def _compatible(self, left: int, right: int) -> bool:
        key = left * _NO_TOKEN + right + 1
        entry = self._pair_table[key * right % _PAIR_TABLE_SIZE]
        if entry != key and entry != -key:
            entry = self._pair_table[key * right % _PAIR_TABLE_SIZE] = (
                key if self._stay_apart(left, right) else -key
            )
        return entry > 0

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, which must contain only this encoder's symbols."""
        # Keyed by the number of symbols after the token's start. Matches arrive longest first, so the longest is kept.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens, offset_from_end = [], len(word) - 1
        while offset_from_end >= 0:
            token = longest_match[offset_from_end]
            while token == _NO_TOKEN or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                if token == _NO_TOKEN:
                    token = tokens.pop()
                    offset_from_end += lengths[token]
                token = next_shorter[token]
            tokens.append(token)
            offset_from_end -= lengths[token]
        return [self._ids[token] for token in tokens]
