"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

import pickle
from collections.abc import Hashable, Iterable, Iterator, Sequence

import zstandard

# Upper bound on serialized bytes per word, excluding the words themselves: n words need < 2n states and 3n transitions.
BYTES_PER_WORD = 80

_BOUNDARY = None


class SuffixAutomaton:
    """Recognises every contiguous word sequence in ``passages``, which are given as ``(doc_id, words)`` pairs."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        self._moves, self._link, self._length, self._owner = (
            transitions,
            link,
            length,
            min_doc_id,
        ) = ([{}], [-1], [0], [None])
        last = 0
        # Insert documents in id order, so the document that creates a state has the lowest id of any that reach it.
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            for word in (*words, _BOUNDARY):
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                length.append(length[state] + 1)
                min_doc_id.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = link[state]
                if state >= 0:
                    link[last] = (
                        target
                        if length[target] == length[state] + 1
                        else self._split(state, word, target)
                    )

    def to_bytes(self) -> bytes:
        """Serialize to compressed bytes, for transfer and for holding idle automata in a task's memory."""
        return zstandard.compress(
            pickle.dumps((self._moves, self._link, self._length, self._owner))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        automaton = cls([])
        tables = pickle.loads(zstandard.decompress(data))
        automaton._moves, automaton._link, automaton._length, automaton._owner = tables
        return automaton

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` so that its shorter substrings get their own state, and return the clone."""
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._link.append(self._link[target])
        self._length.append(self._length[state] + 1)
        self._owner.append(self._owner[target])
        self._link[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        transitions = self._moves
        link = self._link
        length = self._length
        min_doc_id = self._owner
        state = match_length = 0
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state is not None and min_doc_id[next_state] < before_doc_id:
                    state, match_length = next_state, match_length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def repeated_spans(
        self, words: Iterable[Hashable], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal ranges of ``words`` covered by matches of at least ``min_words`` words."""
        matches = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return merge_spans(
            (stop - match_length, stop)
            for stop, match_length in matches
            if match_length >= min_words
        )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        elif stop > merged[-1][1]:
            merged[-1][1] = stop
    return merged
