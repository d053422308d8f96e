"""Tests for guess cost estimation and secret spans. All credentials in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakescope.llm import queries
from stakescope.llm.guess_cost import (
    PATTERN_BITS,
    GuessCostEstimator,
    bits_per_character,
)
from tests.llm.corpus import documents

HIGH_ENTROPY_SECRET = "x7#Kq9!vZ2m"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_SECRET = "3fa85c09d17be426" * 2


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P4ssword1987", ["word", "date"]),
        ("changeme", ["word"]),
        ("dragon24-12-2019", ["word", "date"]),
        ("qwerty!QAZ", ["walk", "walk"]),
        ("abcdefgh", ["walk"]),
        ("k9Zk9Zk9Zk9Z", ["repeat"]),
        (f"monkey{HIGH_ENTROPY_SECRET}xxxxxxxx", ["word", "brute_force", "repeat"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    segments = GuessCostEstimator().cheapest(value)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["pass", "word", "1999", "asd", "f", "aa", "Q", "7"]),
        max_size=7,
    )
)
def test_finds_minimum_cost_segmentation(parts):
    value = "".join(parts)
    estimator = GuessCostEstimator()
    matches = list(estimator.matches(value))

    @cache
    def min_bits_from(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        if not ends:
            return 0
        candidates = [(end, (end - start) * bits_per_character(value)) for end in ends]
        candidates += [(segment.end, segment.bits) for segment in matches[start]]
        return min(PATTERN_BITS + bits + min_bits_from(end) for end, bits in candidates)

    assert estimator.bits(value) == pytest.approx(min_bits_from(0))
