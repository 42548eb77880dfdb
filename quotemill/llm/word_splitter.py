"""Pre-tokenization (word splitting) implemented as a deterministic finite-state transducer.

A transducer is sequential, but each input chunk defines a state-to-state map, and these maps
compose. All chunks are first run from every state in parallel. A prefix scan over their maps then
gives each chunk's actual start state, and a second pass produces the output (Ladner and Fischer,
JACM 1980).
"""

from enum import IntEnum

import numpy as np

# The regex that ``_transition`` implements, as it appears in tokenizer files.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CHUNK_BYTES = 250

Kind = IntEnum(
    "Kind", "OTHER SPACE CONTINUATION NUMBER APOSTROPHE LETTER STMD RV L E", start=0
)
State = IntEnum("State", "BETWEEN LETTERS OTHERS APOSTROPHE AWAITS_E AWAITS_L", start=0)

# Characters that appear as literals in the pattern.
NAMED_KINDS = {
    "'": Kind.APOSTROPHE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "l": Kind.L,
    "e": Kind.E,
}

# Transition output flags: a word starts at the current byte, or started at the previous byte.
_HERE, _BEFORE = 1, 2


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and the word-start flags emitted on reading a byte of this kind."""
    match state, kind:
        case _, Kind.CONTINUATION:
            return state, 0
        case (
            (State.APOSTROPHE, Kind.STMD)
            | (State.AWAITS_E, Kind.E)
            | (State.AWAITS_L, Kind.L)
        ):
            return State.BETWEEN, 0
        case State.APOSTROPHE, Kind.RV:
            return State.AWAITS_E, 0
        case State.APOSTROPHE, Kind.L:
            return State.AWAITS_L, 0
        case State.AWAITS_E | State.AWAITS_L, _:
            next_state, flags = _transition(State.LETTERS, kind)
            return next_state, flags | _BEFORE
        case _, Kind.SPACE:
            return State.BETWEEN, 0
        case _, Kind.NUMBER:
            return State.BETWEEN, _HERE
        case State.OTHERS | State.APOSTROPHE, Kind.OTHER | Kind.APOSTROPHE:
            return State.OTHERS, 0
        case _, Kind.APOSTROPHE:
            return State.APOSTROPHE, _HERE
        case _, Kind.OTHER:
            return State.OTHERS, _HERE
    return State.LETTERS, 0 if state == State.LETTERS else _HERE


_NUM_STATES = len(State)
# Both tables are indexed by ``kind * _NUM_STATES + state``.
_NEXT, _EMITTED = np.array(
    [_transition(state, kind) for kind in Kind for state in State], np.uint8
).T


def find_word_starts(kinds: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Return a mask of word starts, given each byte's ``Kind``. The last byte must be a space."""
    padded = np.pad(
        kinds * np.uint8(_NUM_STATES), (0, -len(kinds) % chunk_bytes), mode="edge"
    )
    steps = np.ascontiguousarray(padded.reshape(-1, chunk_bytes).T)

    state_maps = np.arange(_NUM_STATES, dtype=np.uint8)[:, None]
    for step in steps:
        state_maps = _NEXT.take(step + state_maps)
    states = np.insert(prefix_scan_transitions(state_maps)[0, :-1], 0, 0)

    flags = np.empty_like(steps)
    for step, step_flags in zip(steps, flags, strict=True):
        transitions = (step + states).astype(np.intp)
        step_flags[:] = _EMITTED.take(transitions)
        states = _NEXT.take(transitions)
    flags = flags.T.ravel()[: len(kinds)]
    return (flags & _HERE | np.roll(flags & _BEFORE, -1)) != 0


def prefix_scan_transitions(state_maps: np.ndarray) -> np.ndarray:
    """Compose each column (a state-to-state map) with all preceding ones by recursive doubling."""
    state_maps, stride = state_maps.copy(), 1
    while stride < state_maps.shape[1]:
        state_maps[:, stride:] = np.take_along_axis(
            state_maps[:, stride:], state_maps[:, :-stride], axis=0
        )
        stride *= 2
    return state_maps
