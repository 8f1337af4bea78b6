"""Compile template markup into a word-level automaton.

A template is literal text with two kinds of region, in a syntax similar to SPDX license templates:

* ``<<beginOptional>> ... <<endOptional>>`` is optional, and may contain nested regions.
* ``<<var;name=holder;words=1-12>>`` matches any 1 to 12 words, and
  ``<<var;name=work;match=program|computer program>>`` matches one of the listed alternatives.

All other text is mandatory. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from collections.abc import Iterable

from quotelake.llm.words import PUNCTUATION_SPLIT_TABLE

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = b"*"


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(PUNCTUATION_SPLIT_TABLE).split()


class TokenAutomaton:
    """A position automaton: each non-initial state is one template word, so there are no epsilon transitions."""

    def __init__(self, template: str):
        self.mandatory_words = 0
        self._moves: list[dict[bytes, list[int]]] = [{}]
        frontier, optional_stack = {0}, []
        for index, part in enumerate(_MARKUP.split(template)):
            if index % 2 == 0:
                frontier = self._append(frontier, _split_words(part))
                self.mandatory_words += 0 if optional_stack else len(_split_words(part))
            elif part == "beginOptional":
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif part.startswith("var;"):
                frontier = self._append_variable(frontier, part)
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region is never ended")
        self._accepting = frontier

    def _append(self, frontier: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in frontier:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            frontier = {len(self._moves)}
            self._moves.append({})
        return frontier

    def _append_variable(self, frontier: set[int], markup: str) -> set[int]:
        settings = dict(
            setting.strip().split("=", 1) for setting in markup.split(";")[1:]
        )
        if "match" in settings:
            return set().union(
                *(
                    self._append(frontier, _split_words(choice))
                    for choice in settings["match"].split("|")
                )
            )
        if "words" not in settings:
            raise ValueError(f"<<{markup}>> needs match or words")
        min_words, max_words = map(int, settings["words"].split("-"))
        end_states = frontier = self._append(frontier, [_ANY_WORD] * min_words)
        for _ in range(max_words - min_words):
            frontier = self._append(frontier, [_ANY_WORD])
            end_states = end_states | frontier
        return end_states

    def openings(self) -> set[tuple[bytes, bytes]]:
        """Return the word bigrams that a match can start with."""
        initial_transitions = [
            (word, state) for word, states in self._moves[0].items() for state in states
        ]
        bigrams = {
            (first, second)
            for first, state in initial_transitions
            for second in self._moves[state]
        }
        if self._accepting & {0, *(state for _, state in initial_transitions)} or any(
            _ANY_WORD in bigram for bigram in bigrams
        ):
            raise ValueError(
                "every match of a template must begin with two stated words"
            )
        return bigrams

    def longest_match(self, words: Iterable[bytes]) -> int:
        """Return the length of the longest accepted prefix of ``words``, or 0. Stop reading once no state is active."""
        states, longest = {0}, 0
        for count, word in enumerate(words, 1):
            states = {
                next_state
                for state in states
                for label in (word, _ANY_WORD)
                for next_state in self._moves[state].get(label, ())
            }
            if not states:
                break
            if not states.isdisjoint(self._accepting):
                longest = count
        return longest
