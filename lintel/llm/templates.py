"""Templates with optional and replaceable regions, compiled to word-level automata.

The markup follows SPDX license templates. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text and may be nested. ``<<var;name="x";match="a|b c">>`` matches one of the listed
alternatives. With any other ``match``, or none, it is a wildcard that matches up to ``words="N"``
arbitrary words. Its ``original`` text is always accepted. All other words are mandatory. Matching
ignores ASCII case, whitespace and ASCII punctuation.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from lintel.errors import ParameterError

MAX_WILDCARD_WORDS = 12
_TAG_RE = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE_RE = re.compile(r'(\w+)="([^"]*)"')
_ALTERNATIVES_RE = re.compile(r"[\w |-]+|\([\w |-]+\)")
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_START, _ANY_WORD = 0, None


class TemplateMatch(NamedTuple):
    """A matched word span ``[start, end)``, in which ``exact`` words matched literally."""

    start: int
    end: int
    exact: int


def normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters in UTF-8 text and replace non-alphanumeric ASCII with spaces."""
    return text.translate(_NORMALIZATION_TABLE)


class Template:
    """A position (Glushkov) automaton with one state per markup word and no epsilon transitions."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.mandatory: set[bytes] = set()
        # Transition table: for each state, a mapping from word to next states.
        self._moves: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        end_states, optional_stack = {_START}, []
        for index, part in enumerate(_TAG_RE.split(markup)):
            if index % 2 == 0:
                end_states = self._spell(end_states, part)
                self.mandatory.update([] if optional_stack else _tokenize(part))
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif part.startswith("var"):
                end_states = self._replaceable(
                    end_states, dict(_ATTRIBUTE_RE.findall(part))
                )
            else:
                raise ParameterError(f"template {label}: unexpected <<{part}>>")
        if optional_stack or not self.mandatory:
            raise ParameterError(
                f"template {label} is unclosed or has no mandatory word"
            )
        self._accepting = end_states

    def matches(self, words: Sequence[bytes]) -> Iterator[TemplateMatch]:
        """Yield the match with the most literal words for each position where a match ends."""
        start_transitions = self._moves[_START]
        # Best (exact word count, negated start) per state, so that ties prefer the earliest start.
        active_states: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if not (
                active_states
                or word in start_transitions
                or _ANY_WORD in start_transitions
            ):
                continue
            next_states: dict[int, tuple[int, int]] = {}
            for state, (exact, neg_start) in [
                *active_states.items(),
                (_START, (0, -position)),
            ]:
                for symbol, score in (
                    (word, (exact + 1, neg_start)),
                    (_ANY_WORD, (exact, neg_start)),
                ):
                    for target in self._moves[state].get(symbol, ()):
                        next_states[target] = max(next_states.get(target, score), score)
            active_states = next_states
            if accepting_states := self._accepting & active_states.keys():
                exact, neg_start = max(
                    active_states[state] for state in accepting_states
                )
                yield TemplateMatch(-neg_start, position + 1, exact)

    def _step(self, end_states: set[int], symbol: bytes | None) -> set[int]:
        for state in end_states:
            self._moves[state][symbol].append(len(self._moves))
        self._moves.append(defaultdict(list))
        return {len(self._moves) - 1}

    def _spell(self, end_states: set[int], text: str) -> set[int]:
        for word in _tokenize(text):
            end_states = self._step(end_states, word)
        return end_states

    def _replaceable(
        self, end_states: set[int], attributes: dict[str, str]
    ) -> set[int]:
        exit_states = (
            self._spell(end_states, attributes["original"])
            if "original" in attributes
            else set()
        )
        if _ALTERNATIVES_RE.fullmatch(alternatives := attributes.get("match", "")):
            return exit_states.union(
                *(self._spell(end_states, text) for text in alternatives.split("|"))
            )
        exit_states = exit_states | end_states
        for _ in range(int(attributes.get("words", MAX_WILDCARD_WORDS))):
            end_states = self._step(end_states, _ANY_WORD)
            exit_states |= end_states
        return exit_states


def _tokenize(text: str) -> list[bytes]:
    return normalize_text(text.encode()).split()
