r"""Regex-free splitting of texts into pre-tokens, the spans within which BPE merges apply.

The output matches the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class, refined by lookahead, and each class defines a transition function of a
small DFA. Function composition is associative, so a parallel prefix scan computes the state at every position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.arrays import from_binary, to_binary
from tagloom.llm.texts import all_characters, code_points

# Unicode's White_Space property, and the English contraction suffixes that form a pre-token with their apostrophe.
_WHITE_SPACE = [
    *range(9, 14),
    32,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CONTRACTION_SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]

# Whitespace directly before a non-whitespace character is LEADING_SPACE if it is U+0020, otherwise LAST_WHITE.
(
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    LEADING_SPACE,
    LAST_WHITE,
    BEFORE_SHORT_ENDING,
    BEFORE_LONG_ENDING,
) = _CLASSES = range(8)
(
    CLOSED,
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_WHITE,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = _STATES = range(8)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state for a code point of class ``symbol``, and whether it starts a new pre-token."""
    if symbol == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    if symbol in (BEFORE_SHORT_ENDING, BEFORE_LONG_ENDING) and state not in (
        IN_OTHERS,
        AFTER_SPACE,
    ):
        return (ONE_TO_GO if symbol == BEFORE_SHORT_ENDING else TWO_TO_GO), True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    if symbol in (LEADING_SPACE, LAST_WHITE):
        return (AFTER_SPACE if symbol == LEADING_SPACE else CLOSED), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_SPACE)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


class Pretokenizer:
    """Vectorized pre-tokenizer with lookup tables for character classes and transition function composition."""

    def __init__(self):
        characters = all_characters()
        self._class_of = np.full(len(characters), OTHER, np.uint8)
        self._class_of[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
            LETTER
        )
        self._class_of[
            pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)
        ] = NUMBER
        self._class_of[_WHITE_SPACE] = WHITE

        class_transitions = [
            tuple(_transition(state, symbol)[0] for state in _STATES)
            for symbol in _CLASSES
        ]
        # The constant functions come first, so that each one's index equals the state it returns.
        functions = [(state,) * len(_STATES) for state in _STATES]
        pending = list(class_transitions)
        while pending:
            if (function := pending.pop()) not in functions:
                functions.append(function)
                pending.extend(
                    _compose_transitions(function, step) for step in class_transitions
                )
        self._function_of = np.array(
            [functions.index(function) for function in class_transitions], np.uint16
        )
        self._composed = np.array(
            [
                [functions.index(_compose_transitions(f, g)) for g in functions]
                for f in functions
            ],
            np.uint16,
        )
        self._opens = np.array(
            [
                [_transition(state, symbol)[1] for symbol in _CLASSES]
                for state in _STATES
            ]
        )

    def _classes(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        classes = self._class_of.take(chars)
        continues_text = np.ones(len(chars) + 1, bool)
        continues_text[offsets] = False

        is_whitespace = classes == WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1:-1]
        )
        classes[last_whitespace] = np.where(
            chars[last_whitespace] == ord(" "), LEADING_SPACE, LAST_WHITE
        )

        apostrophes = np.flatnonzero(chars == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[continues_text[matches + lookahead]]
                matches = matches[chars[matches + lookahead] == ord(letter)]
            classes[matches] = (
                BEFORE_SHORT_ENDING if len(suffix) == 1 else BEFORE_LONG_ENDING
            )
        return classes

    def _states_before(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the state before each position with a prefix scan that stops once every function is constant."""
        functions = np.empty(len(classes) + 1, np.uint16)
        functions[1:] = self._function_of.take(classes)
        functions[offsets] = CLOSED
        stride = 1
        while functions.max() >= len(_STATES):
            functions[stride:] = self._composed.take(
                functions[:-stride] * len(self._composed) + functions[stride:]
            )
            stride *= 2
        return functions[:-1]

    def slices(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a zero-copy binary array over the texts, and each text's offset into it."""
        data, _ = from_binary(texts)
        chars, offsets = code_points(texts)
        classes = self._classes(chars, offsets)
        starts = np.flatnonzero(
            self._opens.take(
                self._states_before(classes, offsets) * len(_CLASSES) + classes
            )
        )
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        return to_binary(
            data, np.append(byte_offsets[starts], len(data))
        ), np.searchsorted(starts, offsets)
