"""Probabilistic automaton inference from example strings (ALERGIA; Carrasco and Oncina, 1994).

The examples are inserted into a prefix tree whose states count the next symbol: a character or the
end of the string. A state is merged into an earlier one if neither their counts nor those of their
successors differ significantly under Hoeffding's bound. Fixed prefixes, separators and lengths
remain as chains of states, while variable-length segments collapse into loops.

Random characters would give every example its own branch, with too few samples to test. Only
punctuation and a state's dominant characters therefore get their own edge; the rest share a
wildcard edge.

Merging takes time cubic in the tree depth, so all characters beyond ``MAX_TREE_DEPTH`` are counted
in a single self-looping state, which learns their alphabet and mean count but not their positions.
"""

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Smoothing classes: an unseen character is treated as about as likely as the others in its class.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CHAR_CLASSES)
END = len(ALPHABET)
NUM_SYMBOLS = END + 1
MAX_TREE_DEPTH = 200

_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES) + 1), [*map(len, CHAR_CLASSES), 1]
)
_SYMBOL_CODES = bytes.maketrans(ALPHABET.encode(), bytes(range(END)))
_WILDCARD = -1
_DOMINANT_SHARE, _DOMINANT_COUNT = 0.25, 5
_UNSEEN_PROBABILITY = 1e-6


def encode(token: str) -> bytes:
    """Encode a token over ``ALPHABET`` as symbol codes, terminated by ``END``."""
    return token.encode("ascii").translate(_SYMBOL_CODES) + bytes([END])


def _is_alphanumeric(symbol: int) -> bool:
    return symbol != END and ALPHABET[symbol].isalnum()


class _State:
    def __init__(self):
        self.counts = np.zeros(NUM_SYMBOLS)
        self.edges: dict[int, _State] = {}
        self.runs_on = False

    def frequencies(self) -> np.ndarray:
        """Return the relative frequency of each symbol, followed by that of each class."""
        return (
            np.append(self.counts, np.bincount(_SYMBOL_TO_CLASS, self.counts))
            / self.counts.sum()
        )

    def probabilities(self) -> np.ndarray:
        """Return the next-symbol distribution, smoothed within character classes.

        The more distinct symbols the state has seen, the stronger the smoothing.
        """
        class_prior = (
            self.frequencies()[NUM_SYMBOLS:] / np.bincount(_SYMBOL_TO_CLASS)
        )[_SYMBOL_TO_CLASS]
        prior_weight = np.count_nonzero(self.counts) ** 2
        smoothed = (self.counts + prior_weight * class_prior) / (
            self.counts.sum() + prior_weight
        )
        return (1 - _UNSEEN_PROBABILITY) * smoothed + _UNSEEN_PROBABILITY / NUM_SYMBOLS


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with start state 0.

    ``bits`` holds log2 probabilities and ``following`` next states, indexed by state and symbol.
    """

    bits: list[list[float]]
    following: list[list[int]]

    def log_likelihood(self, symbols: bytes) -> float:
        """Return the log2 probability of an encoded token."""
        state, log_prob = 0, 0.0
        for symbol in symbols:
            log_prob += self.bits[state][symbol]
            state = self.following[state][symbol]
        return log_prob


def _build_prefix_tree(examples: Sequence[bytes]) -> _State:
    root = _State()
    stack = [(root, examples, 0)]
    while stack:
        state, state_examples, depth = stack.pop()
        state.counts += np.bincount(
            [example[depth] for example in state_examples], minlength=NUM_SYMBOLS
        )
        if depth == MAX_TREE_DEPTH:
            state.runs_on = state.counts[:END].any()
            continue
        is_dominant = state.counts >= max(
            _DOMINANT_COUNT, _DOMINANT_SHARE * len(state_examples)
        )
        branches = defaultdict(list)
        for example in state_examples:
            if (symbol := example[depth]) != END:
                use_wildcard = _is_alphanumeric(symbol) and not is_dominant[symbol]
                branches[_WILDCARD if use_wildcard else symbol].append(example)
        for edge in sorted(branches):
            state.edges[edge] = _State()
            stack.append((state.edges[edge], branches[edge], depth + 1))
    return root


def _are_compatible(target: _State, candidate: _State, alpha: float) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / alpha) / 2)
    pairs = [(target, candidate)]
    while pairs:
        a, b = pairs.pop()
        bound = hoeffding_factor * (a.counts.sum() ** -0.5 + b.counts.sum() ** -0.5)
        if np.abs(a.frequencies() - b.frequencies()).max() > bound:
            return False
        pairs += [
            (a.edges[edge], child) for edge, child in b.edges.items() if edge in a.edges
        ]
    return True


def _fold_subtree(target: _State, source: _State) -> None:
    """Merge the subtree rooted at ``source`` into the automaton, starting at ``target``."""
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        a.counts += b.counts
        a.runs_on |= b.runs_on
        for edge, child in b.edges.items():
            if edge in a.edges:
                pairs.append((a.edges[edge], child))
            else:
                a.edges[edge] = child


def _merge_states(root: _State, alpha: float) -> dict[_State, int]:
    """Merge each state, breadth first, into the first compatible one; return ids for the rest."""
    state_ids = {root: 0}
    while frontier := [
        (s, edge)
        for s in state_ids
        for edge, child in s.edges.items()
        if child not in state_ids
    ]:
        for parent, edge in frontier:
            state = parent.edges[edge]
            merge_target = next(
                (s for s in state_ids if _are_compatible(s, state, alpha)), None
            )
            if merge_target is None:
                state_ids[state] = len(state_ids)
            else:
                parent.edges[edge] = merge_target
                _fold_subtree(merge_target, state)
    return state_ids


def infer_automaton(examples: Sequence[str], alpha: float = 0.05) -> Automaton:
    """Infer an automaton from one or more tokens over ``ALPHABET``.

    A lower ``alpha`` merges more states. Unknown transitions lead to an extra sink state with a
    uniform symbol distribution.
    """
    encoded = [encode(example) for example in examples]
    state_ids = _merge_states(_build_prefix_tree(encoded), alpha)
    sink_id = len(state_ids)
    tail_id = len(state_ids) + 1
    tail_state = _State()
    for example in encoded:
        suffix = np.frombuffer(example, np.uint8)[MAX_TREE_DEPTH + 1 :]
        tail_state.counts += np.bincount(suffix, minlength=NUM_SYMBOLS)

    def next_state_id(state: _State, symbol: int) -> int:
        wildcard = state.edges.get(_WILDCARD) if _is_alphanumeric(symbol) else None
        return state_ids.get(
            state.edges.get(symbol, wildcard), tail_id if state.runs_on else sink_id
        )

    probabilities = [
        *(state.probabilities() for state in state_ids),
        np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS),
    ]
    transitions = [
        [next_state_id(state, symbol) for symbol in range(NUM_SYMBOLS)]
        for state in state_ids
    ]
    transitions.append([sink_id] * NUM_SYMBOLS)
    if tail_state.counts.any():
        probabilities.append(tail_state.probabilities())
        transitions.append([tail_id] * NUM_SYMBOLS)
    return Automaton(np.log2(probabilities).tolist(), transitions)
