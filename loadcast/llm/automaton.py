"""Compile multiple regular expressions into a single minimal byte-level DFA, stored as a transition table."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# 0xFF never occurs in UTF-8 and has its own byte class. No pattern matches it, so it can delimit texts.
SEPARATOR = b"\xff"

_BYTES = frozenset(range(255))
_LANE_BYTES = 1024

# Maps regex parser categories to their character class escapes.
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA where ``transitions[state, classes[byte]]`` is the next state and ``accepts[state, pattern]`` flags a match.

    The start state is 0. ``dead`` is the state from which no match is possible, or -1 if there is none.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead: int

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of every match that begins at ``start``, shortest first."""
        transitions = memoryview(self.transitions)
        accepts = self.accepts.any(axis=1).tolist()
        state, position = 0, start
        while state != self.dead:
            if accepts[state]:
                yield position
            if position == len(data):
                return
            state = transitions[state, self.classes[data[position]]]
            position += 1

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned speculatively from the start state in one vectorized pass. Each
        lane is then rescanned from the previous lane's actual end state until it converges with the speculative scan.
        """
        symbols = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(
            self.classes
        )
        steps = np.frombuffer(symbols, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        lane_states = np.empty(steps.shape, np.int32)
        current = np.zeros(steps.shape[1], np.int32)
        for step, step_symbols in enumerate(steps):
            current = table.take(
                current * n_classes + step_symbols, out=lane_states[step]
            )

        states = lane_states.T.ravel()
        states_view = memoryview(states)
        transitions = memoryview(self.transitions)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for position in range(lane_start, lane_start + _LANE_BYTES):
                state = transitions[states_view[position - 1], symbols[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
        return states[: len(data)]


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings matched by the pattern."""
    nfa = _Nfa(1, backwards=False)
    return _minimise(*_determinise(nfa, nfa.add_pattern(pattern, 0)))


def compile_reverse_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts a pattern at each byte where one of its matches starts."""
    nfa = _Nfa(len(patterns), backwards=True)
    start_state = nfa.add_state(
        skips=[
            nfa.add_pattern(pattern, index) for index, pattern in enumerate(patterns)
        ]
    )
    nfa.moves[start_state] = (frozenset(range(256)), start_state)
    return _minimise(*_determinise(nfa, start_state))


class _Nfa:
    """An NFA built with Thompson's construction.

    State k accepts pattern k. Each state has epsilon transitions (``skips``) and at most one byte transition (``moves``).
    """

    def __init__(self, n_patterns: int, backwards: bool):
        self.n_patterns = n_patterns
        self.backwards = backwards
        self.skips: list[list[int]] = [[] for _ in range(n_patterns)]
        self.moves: dict[int, tuple[frozenset[int], int]] = {}

    def add_state(self, skips: Iterable[int] = ()) -> int:
        self.skips.append(list(skips))
        return len(self.skips) - 1

    def add_pattern(self, pattern: str, next_state: int) -> int:
        parsed = syntax.parse(pattern.encode())
        return self._add_sequence(parsed, next_state, parsed.state.flags)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def _add_sequence(self, items: Iterable, next_state: int, flags: int) -> int:
        for opcode, argument in list(items)[:: 1 if self.backwards else -1]:
            next_state = self._add_item(str(opcode), argument, next_state, flags)
        return next_state

    def _add_item(self, opcode: str, argument, next_state: int, flags: int) -> int:
        if opcode == "SUBPATTERN":
            _, set_flags, cleared_flags, items = argument
            return self._add_sequence(
                items, next_state, (flags | set_flags) & ~cleared_flags
            )
        if opcode == "BRANCH":
            return self.add_state(
                [self._add_sequence(items, next_state, flags) for items in argument[1]]
            )
        if opcode == "MAX_REPEAT":
            return self._add_repeat(*argument, next_state, flags)
        state = self.add_state()
        self.moves[state] = (
            _bytes_matched(opcode, argument, flags) & _BYTES,
            next_state,
        )
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        items: Iterable,
        next_state: int,
        flags: int,
    ) -> int:
        entry_state = next_state
        if max_count == syntax.MAXREPEAT:
            entry_state = self.add_state([next_state])
            self.skips[entry_state].append(
                self._add_sequence(items, entry_state, flags)
            )
        else:
            for _ in range(max_count - min_count):
                entry_state = self.add_state(
                    [self._add_sequence(items, entry_state, flags), next_state]
                )
        for _ in range(min_count):
            entry_state = self._add_sequence(items, entry_state, flags)
        return entry_state


def _bytes_matched(opcode: str, argument, flags: int) -> frozenset[int]:
    match opcode:
        case "LITERAL":
            return _bytes_matched("RANGE", (argument, argument), flags)
        case "NOT_LITERAL":
            return _BYTES - _bytes_matched("LITERAL", argument, flags)
        case "RANGE":
            byte_values = bytes(range(argument[0], argument[1] + 1))
            return frozenset(
                byte_values + byte_values.swapcase()
                if flags & re.IGNORECASE
                else byte_values
            )
        case "CATEGORY":
            return frozenset(
                b"".join(re.findall(_CATEGORIES[str(argument)], bytes(_BYTES)))
            )
        case "ANY":
            return _BYTES if flags & re.DOTALL else _BYTES - set(b"\n")
        case "IN":
            members = [
                _bytes_matched(str(op), value, flags)
                for op, value in argument
                if str(op) != "NEGATE"
            ]
            byte_values = frozenset().union(*members)
            return (
                byte_values if len(members) == len(argument) else _BYTES - byte_values
            )
    raise ValueError(
        f"an automaton can't match {opcode}: use no anchors, lookarounds, references or lazy repeats"
    )


def _determinise(nfa: _Nfa, start_state: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = [_BYTES, *{allowed for allowed, _ in nfa.moves.values()}]
    membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
    _, representatives, classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([start_state])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [nfa.moves[state] for state in subset if state in nfa.moves]
        targets = [
            nfa.closure(dst for allowed, dst in moves if byte in allowed)
            for byte in representatives.tolist()
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [pattern in subset for pattern in range(nfa.n_patterns)] for subset in subsets
    ]
    return bytes(classes.tolist()), np.array(transitions), np.array(accepts, bool)


def _minimise(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize the DFA with Moore's algorithm: split blocks until their states transition to the same blocks."""

    def assign_block_ids(signatures: np.ndarray) -> np.ndarray:
        block_ids: dict[bytes, int] = {}
        return np.array(
            [
                block_ids.setdefault(signature.tobytes(), len(block_ids))
                for signature in signatures
            ]
        )

    blocks = assign_block_ids(accepts)
    while (
        refined := assign_block_ids(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    transitions = blocks[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(len(representatives))[:, None]).all(
        axis=1
    ) & ~accepts.any(axis=1)
    return Automaton(
        classes, transitions, accepts, int(is_dead.argmax()) if is_dead.any() else -1
    )
