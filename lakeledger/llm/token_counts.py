"""Exact token counts at every prefix of a text, by dynamic programming.

The tokens of ``word[:end]`` are those of ``word[:start]`` and one more token
``word[start:end]``, for the one ``start`` where merging keeps the two last
tokens apart.  So one pass over a word gives the count at each of its
prefixes; texts add up their words.  Truncation and budget questions read the
stored counts and encode nothing again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.llm.bpe import SPACE, merge, word_pattern

REMEMBERED_WORDS = 1_000_000


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter: printable
    Latin-1 bytes as themselves, the rest as the letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class PrefixCounter:
    """Counts tokens of a byte-level BPE vocabulary at the prefixes of texts."""

    pairs: dict[tuple[bytes, bytes], int]
    tokens: frozenset[bytes]
    specials: tuple[str, ...]
    longest: int = 0
    words: dict[str, list[int]] = field(default_factory=dict)
    apart: dict[tuple[bytes, bytes], bool] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.tokens))

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            whole = [left, right] if left else [right]
            known = self.apart[left, right] = merge(left + right, self.pairs) == whole
        return known

    def word_counts(self, word: bytes) -> list[int]:
        """Entry i is the token count of ``word[:i]``."""
        last, counts = [b""], [0]
        for end in range(1, len(word) + 1):
            # Most often the last token grows by the new byte, or that byte stands alone.
            likely = (end - 1 - len(last[-1]), end - 1)
            for start in (*likely, *range(max(0, end - self.longest), end - 1)):
                token = word[start:end]
                if token in self.tokens and self.stay_apart(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def word_total(self, word: str) -> int:
        total = self.words.get(word)
        if total is None:
            total = self.words[word] = self.word_counts(word.encode())[-1]
        return total

    def parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Stretches of ordinary text, each with the special token that ends it."""
        while True:
            at, special = min(((i, s) for s in self.specials if (i := text.find(s)) >= 0),
                              default=(len(text), ""))
            yield text[:at], special
            if not special:
                return
            text = text[at + len(special):]

    def total(self, text: str | None) -> int:
        """The token count of the whole text; null counts as empty."""
        if len(self.words) > REMEMBERED_WORDS or len(self.apart) > REMEMBERED_WORDS:
            self.words.clear()
            self.apart.clear()
        return sum(sum(map(self.word_total, word_pattern(part).findall(part))) + bool(special)
                   for part, special in self.parts(text or ""))

    def prefixes(self, text: str | None) -> list[int]:
        """Entry i is the token count of ``text[:i]`` encoded by itself."""
        counts = [0]
        for part, special in self.parts(text or ""):
            ahead = self._ordinary_prefixes(part + special)
            base = counts[-1]
            counts += [base + n for n in ahead[1:len(part) + max(len(special), 1)]]
            if special:
                counts.append(base + ahead[len(part)] + 1)
        return counts

    def _ordinary_prefixes(self, text: str) -> list[int]:
        counts, settled, run_start, run_settled = [0], 0, 0, 0
        for match in word_pattern(text).finditer(text):
            word, start = match[0], match.start()
            spaces = len(word) if word[-1] in _spaces() else int(word[0] in _spaces())
            if spaces and not (start and text[start - 1] in _spaces()):
                run_start, run_settled = start, settled
            # A text that ends in white space has the whole run as its last word.
            run = self.word_counts(text[run_start:start + spaces].encode()) if spaces else []
            skipped = len(text[run_start:start].encode())
            own = self.word_counts(word.encode())
            for i, end in enumerate(accumulate(len(c.encode()) for c in word), 1):
                if i <= spaces:
                    counts.append(run_settled + run[skipped + end])
                elif i == 2 and len(word) == 3 and word[0] == "'" and word[1].isalpha():
                    counts.append(settled + 2)   # a contraction cut short is no contraction
                else:
                    counts.append(settled + own[end])
            settled += own[-1]
        return counts


@lru_cache(maxsize=1)
def _spaces() -> frozenset[str]:
    return frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))


@lru_cache(maxsize=2)
def prefix_counter(content: str) -> PrefixCounter:
    """A counter for the content of a tokenizer's JSON file."""
    file = json.loads(content)
    letters = _byte_letters()
    raw = {t: bytes(letters[c] for c in t) for t in file["model"]["vocab"]
           if all(c in letters for c in t)}
    split = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    return PrefixCounter({(raw[a], raw[b]): rank for rank, (a, b) in enumerate(split)},
                         frozenset(raw.values()),
                         tuple(t["content"] for t in file["added_tokens"]))


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(text: Column, content: str) -> Column:
    """The number of tokens of each whole text; null and empty texts have none."""
    @F.pandas_udf("long")
    def total(texts: pd.Series) -> pd.Series:
        counter = prefix_counter(content)
        return pd.Series([counter.total(t) for t in texts], dtype="int64")
    return total(text)


def count_prefixes(text: Column, content: str) -> Column:
    """An array per text whose entry i is the token count of its first i characters."""
    @F.pandas_udf("array<int>")
    def prefixes(texts: pd.Series) -> pd.Series:
        counter = prefix_counter(content)
        return pd.Series([counter.prefixes(t) for t in texts], dtype="object")
    return prefixes(text)


def longest_within(prefix_counts: Column, budget: int) -> Column:
    """How many leading characters stay within a budget, from stored counts."""
    fits = F.transform(prefix_counts, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
