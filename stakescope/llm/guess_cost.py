"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns.

A segment's cost is log2 of the guesses needed for it, plus log2 of the number of pattern types.
Dynamic programming over the positions finds the segmentation with the lowest total cost,
following Wheeler (2016). A bounded number of segments start at each position, so the running time
is linear in the length of the value.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

PATTERNS = ("word", "date", "repeat", "walk", "brute_force")
PATTERN_BITS = math.log2(len(PATTERNS))
MAX_REPEAT_UNIT_LENGTH = 16
MAX_WALK_LENGTH = 32

# Words that are common in passwords and password placeholders, most likely first.
COMMON_WORDS = """
    password secret token key api test admin example changeme your here change me my the pass user
    root default dummy sample placeholder redacted hidden none null true false empty todo insert
    replace enter value string required optional access private auth login guest demo foo bar new
    old this is not set to with welcome letmein iloveyou love you dragon monkey master shadow
    sunshine princess football baseball soccer superman batman trustno hello world freedom whatever
    hunter ninja mustang starwars computer internet super system server database local dev prod
    spring summer autumn winter january february march april may june july august september
    october november december michael jessica charlie jordan thomas daniel ashley
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}


def _key_positions(*layouts: Iterable[str]) -> dict[str, tuple[int, int]]:
    return {
        key: (row, column)
        for layout in layouts
        for row, keys in enumerate(layout)
        for column, key in enumerate(keys)
    }


# Alphabetic sequences are matched as walks on a single-row keyboard.
KEYBOARDS = (
    _key_positions(KEY_ROWS, SHIFTED_ROWS),
    _key_positions([string.ascii_lowercase], [string.ascii_uppercase]),
)
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

YEAR = r"(?:19|20)\d\d"
MONTH = r"(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DAY_OF_YEAR = rf"(?:{DAY}[-/._]?{MONTH}|{MONTH}[-/._]?{DAY})"
# Date formats, each paired with the number of guesses needed to enumerate it.
DATE_PATTERNS = (
    (re.compile(YEAR), 200),
    (re.compile(rf"{DAY_OF_YEAR}[-/._]?\d\d"), 2 * 366 * 100),
    (re.compile(rf"{DAY_OF_YEAR}[-/._]?{YEAR}"), 2 * 366 * 200),
    (re.compile(rf"{YEAR}[-/._]?{DAY_OF_YEAR}"), 2 * 366 * 200),
)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in ``value``."""
    charsets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    )
    chars = set(value)
    pool_size = sum(len(charset) for charset in charsets if chars.intersection(charset))
    return math.log2(max(2, pool_size + len(chars.difference(*charsets))))


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    for pattern, guesses in DATE_PATTERNS:
        if match := pattern.match(value, start):
            yield Segment("date", start, match.end(), math.log2(guesses))


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the starting key, the length and each turn."""
    for keyboard in KEYBOARDS:
        direction, turns = None, 0
        for pos in range(start + 1, min(len(value), start + MAX_WALK_LENGTH)):
            prev_key = keyboard.get(value[pos - 1])
            curr_key = keyboard.get(value[pos])
            step = (
                prev_key
                and curr_key
                and (curr_key[0] - prev_key[0], curr_key[1] - prev_key[1])
            )
            if step not in NEIGHBOUR_OFFSETS:
                break
            direction, turns, length = (
                step,
                turns + (step != direction),
                pos + 1 - start,
            )
            if length >= 3:
                n_paths = (
                    math.comb(length - 2, turns - 1) * len(NEIGHBOUR_OFFSETS) ** turns
                )
                yield Segment(
                    "walk", start, pos + 1, math.log2(len(keyboard) * length * n_paths)
                )


class GuessCostEstimator:
    """Estimates guess cost for an attacker with the dictionary ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        self._ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self._lengths = sorted({len(word) for word in self._ranks if word})
        self._unit_bits = lru_cache(maxsize=4_096)(self.bits)

    def bits(self, value: str) -> float:
        """Return log2 of the number of guesses needed to find ``value``."""
        return sum(PATTERN_BITS + segment.bits for segment in self.cheapest(value))

    def matches(self, value: str) -> Iterator[list[Segment]]:
        """Yield, for each position, the word, date, walk and repeat segments that start there."""
        lower = value.translate(LOWER_CASE)
        variants = {lower, lower.translate(LEET_SUBSTITUTIONS)}
        # Maps each unit length to the first position at which the value stops repeating that unit.
        run_ends = dict.fromkeys(
            range(1, min(MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1), 0
        )
        for start in range(len(value)):
            segments = [
                *_match_dates(value, start),
                *_match_keyboard_walks(value, start),
            ]
            for variant in variants:
                segments += self._words(value, variant, start)
            for unit_len, pos in run_ends.items():
                pos = max(pos, start + unit_len)
                while pos < len(value) and value[pos] == value[pos - unit_len]:
                    pos += 1
                run_ends[unit_len], n_repeats = pos, (pos - start) // unit_len
                if n_repeats > 1:
                    bits = self._unit_bits(value[start : start + unit_len]) + math.log2(
                        n_repeats
                    )
                    segments.append(
                        Segment("repeat", start, start + n_repeats * unit_len, bits)
                    )
            yield segments

    def _words(self, value: str, variant: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches, costing log2(rank) plus 1 per altered letter (1 if all caps)."""
        for end in (
            start + length for length in self._lengths if start + length <= len(value)
        ):
            word = variant[start:end]
            original = value[start:end]
            if word in self._ranks:
                penalty = (
                    1
                    if original == word.upper()
                    else sum(map(str.__ne__, word, original))
                )
                yield Segment(
                    "word", start, end, math.log2(self._ranks[word]) + penalty
                )

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``."""
        char_bits = bits_per_character(value)
        cost = [0.0] + [math.inf] * len(value)
        backpointers = [None] * (len(value) + 1)
        # Brute force has a constant cost per character, so only its best start needs tracking.
        best_start = 0
        for start, candidates in enumerate(self.matches(value)):
            if cost[start] < cost[best_start] + (start - best_start) * char_bits:
                best_start = start
            fallback = Segment(
                "brute_force",
                best_start,
                start + 1,
                (start + 1 - best_start) * char_bits,
            )
            for segment in (*candidates, fallback):
                total = cost[segment.start] + PATTERN_BITS + segment.bits
                if total < cost[segment.end]:
                    cost[segment.end], backpointers[segment.end] = total, segment
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]
