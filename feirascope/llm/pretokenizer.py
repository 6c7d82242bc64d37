r"""Vectorized pre-tokenization for byte-level BPE.

Pre-tokens, the spans within which BPE merges are applied, are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but no regex engine is used. A lookup table maps each code point to a character class, and shifted
comparisons encode the pattern's lookahead in the classes. This reduces the pattern to a small state
machine. Each class defines a state transition function, and function composition is associative, so a
prefix scan computes the state before every character in a batch in a logarithmic number of array passes.
"""

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from feirascope.llm.arrays import from_binary_array, to_binary_array

# Character classes. The last four require lookahead: the final whitespace character before a
# non-whitespace character, and an apostrophe that starts a one- or two-letter contraction.
_CHAR_CLASSES = (
    _OTHER,
    _LETTER,
    _NUMBER,
    _BLANK,
    _LAST_SPACE,
    _LAST_BLANK,
    _QUOTE_ONE,
    _QUOTE_TWO,
) = range(8)
# State machine states. The last two track how many letters remain in a contraction.
_STATES = (
    _CLOSED,
    _IN_OTHERS,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_BLANKS,
    _AFTER_SPACE,
    _ONE_LEFT,
    _TWO_LEFT,
) = range(8)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 15.1 and 16.0. Tokenizer libraries support them, but older Python versions do not.
_RECENT_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0 2EBF0-2EE5D"
)
_RECENT_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class Pretokenizer:
    """Splits texts into pre-tokens using character class and composition tables, which take a moment to build."""

    def __init__(self):
        self._classes = _build_char_class_table()
        transitions = [
            [_transition(state, char_class) for state in _STATES]
            for char_class in _CHAR_CLASSES
        ]
        self._opens = np.array(
            [[starts_pretoken for _, starts_pretoken in row] for row in transitions]
        )
        # Transition function ids: one per class, followed by one per class for the first character of a text.
        inner_funcs = [tuple(state for state, _ in row) for row in transitions]
        initial_funcs = [(func[_CLOSED],) * len(_STATES) for func in inner_funcs]
        funcs, self._composed = _build_composition_table(inner_funcs + initial_funcs)
        self._outcome = np.array([func[_CLOSED] for func in funcs], np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as views of their UTF-8 bytes, and each text's offsets into them."""
        data, text_offsets = from_binary_array(texts)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        text_starts = np.searchsorted(
            char_offsets, text_offsets[:-1][np.diff(text_offsets) > 0]
        )
        classes = self._classify(code_points, text_starts)

        func_ids = classes.astype(np.uint16)
        func_ids[text_starts] += len(_CHAR_CLASSES)
        prev_states = np.roll(self._outcome.take(self._scan(func_ids)), 1)
        prev_states[text_starts] = _CLOSED
        pretoken_starts = char_offsets[
            self._opens.take(classes * len(_STATES) + prev_states)
        ]
        return to_binary_array(
            data, np.append(pretoken_starts, len(data))
        ), np.searchsorted(pretoken_starts, text_offsets)

    def _classify(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        continues_text = np.ones(len(code_points) + 2, bool)
        continues_text[text_starts] = continues_text[len(code_points) :] = False

        def peek(indices: np.ndarray, distance: int) -> np.ndarray:
            """Return the code point `distance` positions after each index, or a space if past the end of its text."""
            in_bounds = continues_text[indices + 1] & continues_text[indices + distance]
            return np.where(
                in_bounds, code_points.take(indices + distance, mode="clip"), ord(" ")
            )

        classes = self._classes.take(code_points)
        whitespace_indices = np.flatnonzero(classes == _BLANK)
        run_ends = whitespace_indices[
            self._classes.take(peek(whitespace_indices, 1)) != _BLANK
        ]
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )

        quote_indices = np.flatnonzero(code_points == ord("'"))
        first = peek(quote_indices, 1)
        second = peek(quote_indices, 2)
        classes[quote_indices[np.isin(first, list(b"stmd"))]] = _QUOTE_ONE
        for suffix in (b"re", b"ve", b"ll"):
            classes[quote_indices[(first == suffix[0]) & (second == suffix[1])]] = (
                _QUOTE_TWO
            )
        return classes

    def _scan(self, func_ids: np.ndarray) -> np.ndarray:
        """Run an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the even indices."""
        if len(func_ids) < 2:
            return func_ids
        prefixes = func_ids.copy()
        prefixes[1::2] = self._scan(self._compose(func_ids[:-1:2], func_ids[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], func_ids[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of `char_class`, and whether that character starts a new pre-token."""
    if state in (_ONE_LEFT, _TWO_LEFT):
        return (_ONE_LEFT if state == _TWO_LEFT else _CLOSED), False
    if char_class in (_LAST_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _CLOSED), True
    if char_class in (_QUOTE_ONE, _QUOTE_TWO) and state not in (
        _IN_OTHERS,
        _AFTER_SPACE,
    ):
        return (_ONE_LEFT if char_class == _QUOTE_ONE else _TWO_LEFT), True
    next_state = {_LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBERS, _BLANK: _IN_BLANKS}.get(
        char_class, _IN_OTHERS
    )
    return next_state, state not in (next_state, _AFTER_SPACE)


def _build_composition_table(generators: list[tuple]) -> tuple[list[tuple], np.ndarray]:
    """Return the closure of `generators` under composition, and a table mapping (i, j) to the id of "apply i, then j"."""
    funcs = list(generators)
    while True:
        compositions = [
            [tuple(second[state] for state in first) for second in funcs]
            for first in funcs
        ]
        new_funcs = {composed for row in compositions for composed in row}.difference(
            funcs
        )
        if not new_funcs:
            func_to_id = {func: func_id for func_id, func in enumerate(funcs)}
            return funcs, np.array(
                [[func_to_id[composed] for composed in row] for row in compositions],
                np.uint16,
            )
        funcs += sorted(new_funcs)


def _build_char_class_table() -> np.ndarray:
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U1"
    )
    table = np.select(
        [categories == "L", categories == "N"], [_LETTER, _NUMBER], _OTHER
    ).astype(np.uint8)
    for char_class, hex_ranges in (
        (_BLANK, _WHITE_SPACE),
        (_LETTER, _RECENT_LETTERS),
        (_NUMBER, _RECENT_NUMBERS),
    ):
        for hex_range in hex_ranges.split():
            bounds = [int(bound, 16) for bound in hex_range.split("-")]
            table[bounds[0] : bounds[-1] + 1] = char_class
    return table
