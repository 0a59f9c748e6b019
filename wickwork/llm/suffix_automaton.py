"""A generalised suffix automaton over the words of benchmark items.

It recognises every contiguous word sequence of every item, using space linear in the total word
count. See Blumer et al., "Complete inverted files for efficient text retrieval and analysis"
(1987).
"""

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches the word n-grams of items. An item shorter than ``ngram_size`` must match in full."""

    def __init__(
        self, items: Sequence[tuple[str | None, list[bytes]]], ngram_size: int
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefix_states = []
        for _, words in items:
            state = _ROOT
            prefix_states.append([state := self._extend(state, word) for word in words])
        topological_order = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )

        # Map each state to the state for the last ``ngram_size`` words of its longest sequence.
        ngram_state = list(range(len(self._moves)))
        for state in topological_order:
            if self._longest[self._link[state]] >= ngram_size:
                ngram_state[state] = ngram_state[self._link[state]]
        self._width = [min(max_length, ngram_size) for max_length in self._longest]
        self.items_of: dict[int, set[str | None]] = {}
        for (item_id, _), states in zip(items, prefix_states):
            for state in states[min(ngram_size, len(states)) - 1 :]:
                self.items_of.setdefault(ngram_state[state], set()).add(item_id)

        # Map each state to the nearest n-gram state on its suffix link chain, or the root if none.
        self._nearest = [_ROOT] * len(self._moves)
        for state in topological_order:
            inherited = self._nearest[self._link[state]]
            self._nearest[state] = state if state in self.items_of else inherited

    def occurrences(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Scan a text's words, tracking the longest match ending at each position.

        Yields ``(start, end, key, match_length)`` for every n-gram occurrence, ordered by ``end``:
        its word offsets, its key in ``items_of``, and the length of that longest match.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        nearest = self._nearest
        vocabulary = transitions[_ROOT]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state][word]
            match_length += 1
            match_state = nearest[state]
            while match_state:
                if self._width[match_state] <= match_length:
                    yield end - self._width[match_state], end, match_state, match_length
                match_state = nearest[suffix_links[match_state]]

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the item prefix at state ``last`` with ``word`` and return the resulting state."""
        if word in self._moves[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, source: int, word: bytes) -> int:
        """Return the target of ``source`` on ``word``, cloning it if it holds longer sequences."""
        target = self._moves[source][word]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
