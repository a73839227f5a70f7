"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelstar.llm.words import NOT_ALPHANUMERIC, TokenizedWords, split_words

_ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the input token sequences, in linear space.

    A state represents substrings with the same end positions. ``length`` is the length of the
    longest, and the suffix ``link`` points to the state of the longest suffix that also ends
    elsewhere. Transitions are stored in flat arrays, sorted by token, to save memory because every
    worker holds its own copy.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        builder = _AutomatonBuilder(sequences)
        self.link = array("i", builder.link)
        self.length = array("i", builder.length)
        self._bounds = array("i", accumulate(map(len, builder.moves), initial=0))
        self._tokens = array("i", chain.from_iterable(map(sorted, builder.moves)))
        self._targets = array(
            "i", (edges[token] for edges in builder.moves for token in sorted(edges))
        )

    def stream(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        bounds = self._bounds
        edge_tokens = self._tokens
        targets = self._targets
        state = match_len = 0
        for token in tokens:
            while True:
                end = bounds[state + 1]
                edge = bisect_left(edge_tokens, token, bounds[state], end)
                if edge < end and edge_tokens[edge] == token:
                    state, match_len = targets[edge], match_len + 1
                    break
                if state == _ROOT:
                    break
                state = self.link[state]
                match_len = self.length[state]
            yield state, match_len


class _AutomatonBuilder:
    """Builds the states of a ``SuffixAutomaton`` incrementally, one token at a time."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, _ROOT, self.length[last] + 1)
        while last != -1 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last != -1:
            self.link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the target state for ``token``, cloned if it also represents longer substrings."""
        target = self.moves[source][token]
        length = self.length[source] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while source != -1 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1


class ItemMatcher:
    """Matches benchmark item windows: n-grams of ``window`` words, or the whole item if shorter."""

    def __init__(self, item_ids: Sequence[str | None], texts: pa.Array, window: int):
        words = split_words(texts, NOT_ALPHANUMERIC)
        items = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._automaton = SuffixAutomaton(items)
        self._vocabulary = words.vocabulary
        self._unknown = len(words.vocabulary)
        self._pairs = np.unique(self._pair_keys(words.codes))
        # Minimum length in words of a window ending with each token.
        self._shortest = np.full(self._unknown + 1, np.iinfo(np.int64).max)
        # Length in words of each state's window, or 0 if it has none.
        self._width = array("i", [0]) * len(self._automaton.link)

        states_by_length = np.argsort(self._automaton.length)[1:].tolist()
        window_states = self._window_states(states_by_length, window)
        postings = []
        for item_index, (item_id, tokens) in enumerate(
            zip(item_ids, items, strict=True)
        ):
            width = min(window, len(tokens))
            np.minimum.at(self._shortest, np.array(tokens[width - 1 :], int), width)
            for state in {
                window_states[s]
                for s, length in self._automaton.stream(tokens)
                if length >= width
            }:
                self._width[state] = width
                if item_id is not None:
                    postings.append(state << 32 | item_index)
        self._item_ids = list(item_ids)
        self._listed = array("q", sorted(postings))
        self._nearest = self._nearest_windows(states_by_length)

    def occurrences(self, words: TokenizedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield every window match, ordered by end position.

        Each tuple holds the start word index, the exclusive end index, the length of the longest
        match ending there, and a key for ``items_with``. Indices are relative to the whole batch.
        """
        token_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            self._unknown
        )
        tokens = token_ids.to_numpy()[words.codes]
        for start, stop in self._stretches(tokens, words.bounds):
            matches = self._automaton.stream(tokens[start:stop].tolist())
            for end, (state, match_len) in enumerate(matches, start + 1):
                state = self._nearest[state]
                while state != _ROOT:
                    if match_len >= self._width[state]:
                        yield end - self._width[state], end, match_len, state
                    state = self._nearest[self._automaton.link[state]]

    def items_with(self, window_key: int) -> Sequence[str]:
        """Return the IDs of the items that contain this window."""
        start, end = (
            bisect_left(self._listed, key << 32) for key in (window_key, window_key + 1)
        )
        return [
            self._item_ids[posting & 0xFFFFFFFF] for posting in self._listed[start:end]
        ]

    def _window_states(self, states_by_length: Sequence[int], window: int) -> list[int]:
        """Map each state to the state of its last ``window`` tokens, or to itself if shorter."""
        link = self._automaton.link
        length = self._automaton.length
        window_states = list(range(len(link)))
        for state in states_by_length:
            if length[link[state]] >= window:
                window_states[state] = window_states[link[state]]
        return window_states

    def _nearest_windows(self, states_by_length: Sequence[int]) -> Sequence[int]:
        """Map each state to the nearest window state on its suffix link chain, including itself."""
        nearest = array("i", [_ROOT]) * len(self._automaton.link)
        for state in states_by_length:
            nearest[state] = (
                state if self._width[state] else nearest[self._automaton.link[state]]
            )
        return nearest

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Split the tokens into candidate segments, skipping those too short for a window.

        A match cannot cross a text boundary or contain a bigram that appears in no item.
        """
        in_vocabulary = tokens != self._unknown
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        bigram_keys = self._pair_keys(tokens)[bigram_starts]
        candidate_keys = np.append(self._pairs, -1)[
            self._pairs.searchsorted(bigram_keys)
        ]
        is_continuation = np.zeros(len(tokens) + 1, bool)
        is_continuation[bigram_starts + 1] = candidate_keys == bigram_keys
        is_continuation[bounds] = False
        splits = np.flatnonzero(~is_continuation)
        min_lengths = np.minimum.reduceat(self._shortest[tokens], splits[:-1])
        candidates = np.flatnonzero(np.diff(splits) >= min_lengths)
        return zip(
            splits[candidates].tolist(), splits[candidates + 1].tolist(), strict=True
        )

    def _pair_keys(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1].astype(np.int64) * (self._unknown + 1) + tokens[1:]
