"""A word-level suffix automaton (Blumer et al., 1985) for substring matching against multiple passages."""

import pickle
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

# Sentinel between passages. Words are never empty, so no match can cross it.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, maximum length and the smallest doc id containing its strings."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, list[bytes]]]) -> Self:
        """Build an automaton from ``(doc_id, words)`` pairs, with at most two states and three transitions per word."""
        automaton = transitions, links, lengths, first_docs = cls([{}], [-1], [0], [0])
        interned_words, last = {}, 0

        def add_state(
            state_transitions: dict, link: int, length: int, first_doc: int
        ) -> int:
            transitions.append(state_transitions)
            links.append(link)
            lengths.append(length)
            first_docs.append(first_doc)
            return len(transitions) - 1

        # Sort by doc id so that each state is created by the earliest document containing its strings.
        for doc_id, words in sorted(passages):
            for word in [*map(interned_words.setdefault, words, words), _SEPARATOR]:
                state = last
                last = add_state({}, 0, lengths[last] + 1, doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = add_state(
                    transitions[target].copy(),
                    links[target],
                    lengths[state] + 1,
                    first_docs[target],
                )
                links[last] = links[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return automaton

    def to_bytes(self) -> bytes:
        """Serialize the automaton so it can be sent to other tasks."""
        return pickle.dumps(tuple(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize an automaton from the output of :meth:`to_bytes`."""
        return cls(*pickle.loads(data))

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, considering only documents with a smaller id."""
        transitions, links, lengths, first_docs = self
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length

    def maximal_spans(
        self, words: list[bytes], doc_id: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each maximal match of at least ``min_length`` words.

        A match cannot contain an out-of-vocabulary word, so only sufficiently long runs of known words are scanned.
        """
        is_known = bytes(map(self.moves[0].__contains__, words))
        for run in re.finditer(rb"\x01{%d,}" % min_length, is_known):
            lengths = [
                *self.matching_statistics(words[run.start() : run.end()], doc_id),
                0,
            ]
            for end, (length, next_length) in enumerate(
                pairwise(lengths), run.start() + 1
            ):
                if next_length <= length >= min_length:
                    yield end - length, end
