"""Infer the format of a family of strings as a probabilistic automaton (ALERGIA; Carrasco and Oncina 1994).

Builds a prefix tree from the examples, then merges states whose suffix distributions are statistically
indistinguishable. In the random part of a credential every prefix is unique and provides no statistics, so a
character gets a literal transition only where many examples share it, as in a fixed prefix or a separator. All
other characters use a wildcard transition, whose character counts are pooled across the whole format.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np

# Strings are ASCII. Two extra symbols represent end-of-string and any character without a literal transition.
END, WILDCARD = 128, 129

# A literal transition requires the character to occur in at least this fraction of a state's examples, with at
# most this probability of doing so by chance given its overall frequency in the format.
_LITERAL_SHARE, _LITERAL_CHANCE = 0.3, 1e-5
# Pseudocount added to every character in the wildcard distribution.
_UNSEEN_COUNT = 0.01
# Below this many strings (e.g. a single very long one), a scalar loop is faster than vectorized traversal.
_LOCKSTEP_STRINGS = 32


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def _is_literal(count: int, total: int, frequency: float) -> bool:
    """Check whether a character qualifies for a literal transition, using a union bound on the binomial tail."""
    if count < _LITERAL_SHARE * total:
        return False
    return math.log(math.comb(total, count)) + count * math.log(frequency) <= math.log(
        _LITERAL_CHANCE
    )


def _build_prefix_tree(examples: Sequence[bytes]) -> tuple[_State, Counter]:
    """Return the root of the prefix tree and the counts of characters matched by wildcard transitions."""
    root = _State()
    wildcard_counts = Counter()
    char_counts = Counter(b"".join(examples))
    stack = [(root, 0, examples)]
    while stack:
        state, depth, strings = stack.pop()
        symbols = [string[depth] if depth < len(string) else END for string in strings]
        literals = {
            symbol
            for symbol, count in Counter(symbols).items()
            if symbol == END
            or _is_literal(
                count, len(strings), char_counts[symbol] / char_counts.total()
            )
        }
        branches = defaultdict(list)
        for string, symbol in zip(strings, symbols):
            if symbol not in literals:
                wildcard_counts[symbol] += 1
                symbol = WILDCARD
            branches[symbol].append(string)
        for symbol, branch in sorted(branches.items()):
            state.counts[symbol] = len(branch)
            if symbol != END:
                state.children[symbol] = _State()
                stack.append((state.children[symbol], depth + 1, branch))
    return root, wildcard_counts


def _max_frequency_difference(left: _State, right: _State) -> float:
    """Return the largest difference in any symbol's relative frequency between two states."""
    n, m = left.counts.total(), right.counts.total()
    return max(
        abs(left.counts[symbol] / n - right.counts[symbol] / m)
        for symbol in {*left.counts, *right.counts}
    )


def _states_differ(left: _State, right: _State, significance: float) -> bool:
    """Check whether any symbol's relative frequency differs by more than the Hoeffding bound."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    return _max_frequency_difference(left, right) > margin * (
        left.counts.total() ** -0.5 + right.counts.total() ** -0.5
    )


def _states_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check that neither the two states nor any of their corresponding descendants differ significantly."""
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        if _states_differ(left, right, significance):
            return False
        stack += [
            (left.children[edge], child)
            for edge, child in right.children.items()
            if edge in left.children
        ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        left, right = stack.pop()
        left.counts.update(right.counts)
        for symbol, child in right.children.items():
            if left.children.setdefault(symbol, child) is not child:
                stack.append((left.children[symbol], child))


def _merge_states(root: _State, significance: float) -> dict[_State, int]:
    """Merge each state into the closest compatible one, highest count first. Return the remaining states' ids."""
    state_ids, incompatible = {root: 0}, {}
    while frontier := [
        (state, edge)
        for state in state_ids
        for edge, child in state.children.items()
        if child not in state_ids
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        subtree = parent.children[symbol]
        excluded = incompatible.pop(subtree, ())
        candidates = sorted(
            (state for state in state_ids if state not in excluded),
            key=partial(_max_frequency_difference, subtree),
        )
        if target := next(
            (
                state
                for state in candidates
                if _states_compatible(state, subtree, significance)
            ),
            None,
        ):
            parent.children[symbol] = target
            _merge_subtree(target, subtree)
            incompatible.clear()
        else:
            # A deeper mismatch also makes the successors incompatible. Cache it to avoid re-traversing long keys.
            if len(subtree.children) == 1:
                [(edge, child)] = subtree.children.items()
                incompatible[child] = {
                    state.children[edge]
                    for state in state_ids
                    if not _states_differ(state, subtree, significance)
                }
            state_ids[subtree] = len(state_ids)
    return state_ids


@dataclass(frozen=True)
class Automaton:
    """Transition tables holding the next state and log2 probability for each state and symbol up to ``END``."""

    targets: np.ndarray
    bits: np.ndarray

    @classmethod
    def inferred(
        cls, examples: Sequence[bytes], significance: float = 0.05
    ) -> "Automaton":
        root, wildcard_counts = _build_prefix_tree(examples)
        state_ids = _merge_states(root, significance)
        smoothed = np.array(
            [wildcard_counts[symbol] + _UNSEEN_COUNT for symbol in range(END)] + [0]
        )
        targets = np.zeros((len(state_ids), END + 1), np.int32)
        counts = np.zeros((len(state_ids), END + 1))
        for state, state_id in state_ids.items():
            literals = [symbol for symbol in state.counts if symbol != WILDCARD]
            if WILDCARD in state.children:
                targets[state_id] = state_ids[state.children[WILDCARD]]
                counts[state_id] = (
                    state.counts[WILDCARD]
                    * smoothed
                    / (smoothed.sum() - smoothed[literals].sum())
                )
            targets[state_id, literals] = [
                state_ids.get(state.children.get(symbol), 0) for symbol in literals
            ]
            counts[state_id, literals] = [state.counts[symbol] for symbol in literals]
        return cls._from_counts(targets, counts)

    @classmethod
    def of_pairs(cls, counts: np.ndarray) -> "Automaton":
        """Build a Markov chain from counts of each symbol after each character. Row 0 is the start state."""
        return cls._from_counts(
            np.tile(np.arange(END + 1) % END, (END, 1)), counts + 1.0
        )

    @classmethod
    def _from_counts(cls, targets: np.ndarray, counts: np.ndarray) -> "Automaton":
        with np.errstate(divide="ignore"):
            return cls(targets, np.log2(counts / counts.sum(axis=1, keepdims=True)))

    def log_likelihood(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each string ``data[start:end]``, vectorized across strings."""
        log_probs = np.zeros(len(starts))
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        positions = starts
        while active.size >= _LOCKSTEP_STRINGS:
            symbols = np.where(
                positions < ends[active], data.take(positions, mode="clip"), END
            )
            log_probs[active] += self.bits[states, symbols]
            pending = (symbols != END) & (log_probs[active] > -np.inf)
            active = active[pending]
            states = self.targets[states, symbols][pending]
            positions = positions[pending] + 1
        for row, state, start in zip(active, states.tolist(), positions):
            log_probs[row] += self._walk(state, data[start : ends[row]].tobytes())
        return log_probs

    def _walk(self, state: int, suffix: bytes) -> float:
        log_prob = 0.0
        for symbol in suffix:
            log_prob = log_prob + self.bits.item(state, symbol)
            state = self.targets.item(state, symbol)
            if log_prob == -math.inf:
                break
        return log_prob + self.bits.item(state, END)
