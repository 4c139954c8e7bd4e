"""Byte-pair merging of single words, and the split of a text into words."""

from __future__ import annotations

import heapq
import re
import sys
import unicodedata
from collections.abc import Mapping
from functools import lru_cache

Pairs = Mapping[tuple[bytes, bytes], int]

UNMERGED = sys.maxsize
# Words beyond this length are merged with a heap instead of repeated scans.
LONG_WORD = 64
# Unicode's White_Space characters; Python's own \s also takes \x1c-\x1f.
SPACE = "\t-\r \x85\xa0  -     　"


@lru_cache(maxsize=1)
def _numerals() -> frozenset[str]:
    """Numbers that are no decimal digits, such as superscripts and Roman numerals."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1))
                     if unicodedata.category(c) in ("Nl", "No"))


@lru_cache(maxsize=2)
def _word_pattern(numerals: str) -> re.Pattern[str]:
    return re.compile(
        rf" ?[^\W\d_{numerals}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[\d{numerals}]+"
        rf"| ?(?:[^{SPACE}\w]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def word_pattern(text: str) -> re.Pattern[str]:
    """The usual byte-level split: contractions, then runs of letters, of
    numbers and of other signs, each with one leading space, then white space.

    Python's ``re`` takes numerals for letters.  Naming them in the pattern
    makes it slow, so only texts that hold some get the longer pattern.
    """
    if text.isascii() or _numerals().isdisjoint(text):
        return _word_pattern("")
    return _word_pattern("".join(sorted(_numerals())))


def merge(word: bytes, pairs: Pairs) -> list[bytes]:
    """The tokens of one word: merge the adjacent pair of lowest rank, leftmost
    first, until no adjacent pair has a rank."""
    if len(word) > LONG_WORD:
        return _merge_long(word, pairs)
    parts = [word[i:i + 1] for i in range(len(word))]
    ranks = [pairs.get(pair, UNMERGED) for pair in zip(parts, parts[1:])]
    while ranks and (best := min(ranks)) != UNMERGED:
        at = ranks.index(best)
        token = parts[at] + parts[at + 1]
        parts[at:at + 2] = [token]
        del ranks[at]
        if at:
            ranks[at - 1] = pairs.get((parts[at - 1], token), UNMERGED)
        if at < len(ranks):
            ranks[at] = pairs.get((token, parts[at + 1]), UNMERGED)
    return parts


def _merge_long(word: bytes, pairs: Pairs) -> list[bytes]:
    """The same merges in n log n steps; a merged token lives at its first byte."""
    n = len(word)
    token = [word[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def candidate(left: int):
        right = after[left] if left >= 0 else n
        if right < n and (rank := pairs.get((token[left], token[right]))) is not None:
            heapq.heappush(heap, (rank, left, token[left], token[right]))

    heap: list[tuple[int, int, bytes, bytes]] = []
    for i in range(n - 1):
        candidate(i)
    while heap:
        _, left, a, b = heapq.heappop(heap)
        right = after[left]
        if token[left] != a or right >= n or token[right] != b:
            continue                       # one of the two was merged meanwhile
        token[left], token[right] = a + b, b""
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        candidate(before[left])
        candidate(left)
    return [t for t in token if t]
