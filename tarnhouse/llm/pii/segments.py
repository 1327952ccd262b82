"""Candidate segment generation and feature extraction for lines of text.

Most features are segment-level, such as the shape sequence, digit count or checksum, and are unavailable to a
token-level tagger. Each is computed as the difference of two prefix sums, so it takes constant time regardless of
segment length.
"""

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

from tarnhouse.llm.pii.patterns import luhn_sum
from tarnhouse.llm.tokens import combine_hashes

MAX_ENTITY_TOKENS = 20
FEATURE_BUCKETS = 1 << 18

# Cue words that typically precede a person's name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
NAME_CUES = (*TITLES, "Dear", "Name", "name", "Regards", "regards", "Sincerely")
# Every entity contains an anchor or closely follows one. The pattern is valid in both Python and Arrow regex syntax.
ANCHOR_PATTERN = rf"[0-9@]|\b(?:dot|DOT|{'|'.join(NAME_CUES)})\b|[\[(]at[\])]"
_MAX_ANCHOR_DISTANCE = 2

_TOKEN = re.compile(r"[^\W_]+|\S")
_HEX_GROUP = re.compile(r"[0-9a-fA-F]{1,4}")
_HASH_BASE = 0x100000001B3


class _TokenFeatures(NamedTuple):
    """Orthographic features of a token."""

    word: int
    shape: int
    rough_shape: int
    can_start: bool
    can_end: bool
    is_number: bool
    is_over_255: bool
    is_capitalised: bool
    is_other_word: bool
    is_at: bool
    is_dot: bool
    is_colon: bool
    is_other_sign: bool
    digits: int
    luhn_if_even: int
    luhn_if_odd: int


@lru_cache(1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    word = token.lower()
    is_number = token.isascii() and token.isdigit()
    is_symbol = not token.isalnum() or word in ("at", "dot")
    if is_number:
        shape, rough_shape = f"{int(token[0] != '0')}:{min(len(token), 20)}", "9"
    elif is_symbol:
        shape = rough_shape = word
    elif token.isalpha():
        shape, rough_shape = (
            "Aa" if token.istitle() else "A" if token.isupper() else "a"
        ), "a"
    else:
        shape, rough_shape = (
            ("hex", "9") if _HEX_GROUP.fullmatch(token) else ("a9", "a")
        )
    digits = token if is_number and len(token) < 20 else ""
    return _TokenFeatures(
        *(
            xxh32_intdigest(text.encode())
            for text in (shape if is_number else word, shape, rough_shape)
        ),
        can_start=not is_symbol or token in ("+", "("),
        can_end=not is_symbol,
        is_number=is_number,
        is_over_255=int(digits or 0) > 255,
        is_capitalised=shape == "Aa",
        is_other_word=not (is_number or is_symbol or shape in ("Aa", "hex")),
        is_at=word in ("@", "at"),
        is_dot=word in (".", "dot"),
        is_colon=token == ":",
        is_other_sign=not token.isalnum() and token not in "@.:+-_()[]",
        digits=len(token) * is_number,
        luhn_if_even=luhn_sum(digits),
        luhn_if_odd=luhn_sum(digits + "0"),
    )


class TokenizedLines:
    """A flat token sequence for a batch of lines, with two padding tokens before, between and after the lines."""

    def __init__(self, lines: Sequence[str]) -> None:
        token_texts, positions, anchor_mask = ["", ""], [(-1, -2, -1)] * 2, [False] * 2
        for line_index, line in enumerate(lines):
            matches = list(_TOKEN.finditer(line))
            is_anchor = np.zeros(len(matches) + 2, bool)
            anchor_offsets = [
                anchor.start() for anchor in re.finditer(ANCHOR_PATTERN, line)
            ]
            is_anchor[
                np.searchsorted(
                    [match.end() for match in matches], anchor_offsets, side="right"
                )
            ] = True
            token_texts += [*(match[0] for match in matches), "", ""]
            positions += [
                *((line_index, *match.span()) for match in matches),
                *positions[:2],
            ]
            anchor_mask += is_anchor.tolist()

        self.line, self.start, self.end = np.array(positions).T
        vocabulary = {
            token: token_id for token_id, token in enumerate(dict.fromkeys(token_texts))
        }
        feature_table = np.array(
            list(map(_extract_token_features, vocabulary)), np.uint32
        )
        self._tokens = tokens = _TokenFeatures(
            *feature_table[list(map(vocabulary.get, token_texts))].T
        )
        self._is_glued = np.append(False, self.start[1:] == self.end[:-1])
        self._anchors_before = _prefix_sum(np.array(anchor_mask))
        self._before = _TokenFeatures(*map(_prefix_sum, tokens))

        # A token's contribution to the Luhn checksum depends on the parity of the digit count after it in the segment.
        parity = self._before.digits[1:] % 2
        luhn_terms = (
            np.where(parity == end_parity, tokens.luhn_if_even, tokens.luhn_if_odd)
            for end_parity in (0, 1)
        )
        self._luhn_before = np.array(list(map(_prefix_sum, luhn_terms)))

        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._shapes_before = _prefix_sum(
            combine_hashes(tokens.shape, self._is_glued) * powers
        )
        self._rough_shapes_before = _prefix_sum(
            combine_hashes(tokens.rough_shape, self._is_glued) * powers
        )

    def __len__(self) -> int:
        return len(self.line)

    def candidates(
        self, block_start: int, block_stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of all candidate segments that start in the given token range."""
        starts = block_start + np.flatnonzero(
            self._tokens.can_start[block_start:block_stop]
        )
        stops = np.minimum(
            starts[:, None] + np.arange(1, MAX_ENTITY_TOKENS + 1), len(self)
        )
        is_anchored = (
            self._anchors_before[stops]
            > self._anchors_before[starts - _MAX_ANCHOR_DISTANCE, None]
        )
        has_valid_end = (self.line[stops - 1] == self.line[starts, None]) & (
            self._tokens.can_end[stops - 1] > 0
        )
        rows, columns = np.nonzero(is_anchored & has_valid_end)
        return starts[rows], stops[rows, columns]

    def features(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return hashed feature bucket indices, with one row per feature template and one column per segment."""
        tokens = self._tokens
        no_space = self._is_glued
        last = stops - 1
        totals = _TokenFeatures(
            *(prefix[stops] - prefix[starts] for prefix in self._before)
        )

        def hash_shape_sequence(shapes: np.ndarray, prefix: np.ndarray) -> np.ndarray:
            return combine_hashes(
                shapes[starts],
                (prefix[stops] - prefix[starts + 1]) * self._inverse_powers[starts],
            )

        shape = hash_shape_sequence(tokens.shape, self._shapes_before)
        rough_shape = hash_shape_sequence(tokens.rough_shape, self._rough_shapes_before)
        parity = self._before.digits[stops] % 2
        passes_luhn = (
            self._luhn_before[parity, stops] - self._luhn_before[parity, starts]
        ) % 10 == 0
        passes_luhn &= totals.digits >= 12
        word_count = totals.is_capitalised + totals.is_other_word
        cue = tokens.word[starts - 2 + tokens.can_end[starts - 1]]
        left_context = combine_hashes(
            no_space[starts],
            tokens.rough_shape[starts - 1],
            no_space[starts] & no_space[starts - 1],
        )
        right_context = combine_hashes(
            no_space[stops],
            tokens.rough_shape[stops],
            no_space[stops] & no_space[stops + 1],
        )
        templates = [
            (shape, passes_luhn, totals.is_over_255 > 0),
            (shape, cue),
            (rough_shape,),
            (rough_shape, totals.is_over_255 > 0),
            (rough_shape, totals.digits, passes_luhn),
            (totals.digits, passes_luhn, word_count > 0, tokens.shape[starts]),
            (totals.is_at, totals.is_dot > 0, totals.is_other_sign > 0),
            (totals.is_colon, totals.is_dot > 0),
            (
                np.minimum(totals.is_number, 6),
                totals.is_capitalised,
                np.minimum(totals.is_other_word, 6),
            ),
            (
                tokens.shape[starts],
                tokens.rough_shape[starts + 1],
                no_space[starts + 1],
            ),
            (tokens.shape[last], tokens.rough_shape[last - 1], no_space[last]),
            (tokens.word[starts],),
            (tokens.word[last],),
            (tokens.word[last], rough_shape),
            (cue,),
            (tokens.word[starts - 2], tokens.word[starts - 1]),
            (left_context,),
            (right_context,),
            (tokens.shape[last], tokens.shape[stops], no_space[stops]),
        ]
        hashes = np.array(
            [
                combine_hashes(template_id, *parts)
                for template_id, parts in enumerate(templates)
            ]
        )
        return (hashes & FEATURE_BUCKETS - 1).astype(np.int32)


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums modulo 2^64, with the total as the last element."""
    return np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
