"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit tokens.

A state represents the bytes that have been consumed but whose tokens could still change. Merges
have bounded lookahead, so the number of states is finite (Berglund, Martens and van der Merwe,
Constructing a BPE Tokenization DFA, 2024). There are too many to enumerate, so transitions are
compiled lazily on first use, as in regular-expression engines.

Tokens are strings of symbols: ``chr(byte)``, or ``chr(byte + WORD_END)`` for a word's last byte.
"""

import math
from array import array
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np

from quotemill.llm.blocks import sizes_to_offsets, sum_segments, concat_ranges

WORD_END = 256

# Above this size, the transition table is reset before the next batch. Results are unaffected.
MAX_TRANSITIONS = 800_000

# State ids are multiples of ``_NUM_BASE_SYMBOLS``, so adding a symbol gives the transition key.
# A transition packs the next state and the offset and count of its token ids into one integer.
_NUM_BASE_SYMBOLS = 2 * WORD_END
_IDS_SHIFT, _COUNT_SHIFT = 32, 56
_STATE_MASK = (1 << _IDS_SHIFT) - 1
_IDS_MASK = (1 << _COUNT_SHIFT - _IDS_SHIFT) - 1

# Recent transitions are also cached in a hash table of this prime size for vectorised lookups.
_HASH_TABLE_SIZE = 2_097_143
# With fewer words remaining than this, vectorisation is no longer worth the overhead.
_MIN_VECTORISED_BATCH = 32


class MergeTransducer:
    """Encodes words as token ``ids`` using the merge ``ranks`` of token pairs.

    Words are passed as a byte array with offsets and must be non-empty.
    """

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[tuple[str, str], int]):
        self._ids = ids
        self._ranks = ranks
        self._unfinished = {
            token[:length] for token in ids for length in range(len(token))
        }
        self._merged = lru_cache(1 << 16)(self._merge)
        self._start_anew()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each word."""
        return sum_segments(self._run(data, offsets) >> _COUNT_SHIFT, offsets)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and their per-word offsets."""
        transitions = self._run(data, offsets)
        counts = transitions >> _COUNT_SHIFT
        indices = concat_ranges(transitions >> _IDS_SHIFT & _IDS_MASK, counts)
        return (
            np.frombuffer(self._emitted, np.uint32)[indices],
            sizes_to_offsets(counts)[offsets],
        )

    def _start_anew(self) -> None:
        self._pending, self._states = [""], {"": 0}
        self._emitted, self._emissions = array("I"), {}
        self._transitions: dict[int, int] = {}
        self._recent = np.full((_HASH_TABLE_SIZE, 2), -1)

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the transducer and return the packed transition for each input byte."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._start_anew()
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += WORD_END
        transitions = np.empty(len(data), np.int64)
        cursors = offsets[:-1]
        states = np.zeros(len(offsets) - 1, np.int64)
        while len(cursors) >= _MIN_VECTORISED_BATCH:
            transitions[cursors] = packed = self._look_up(states + symbols[cursors])
            has_next = symbols[cursors] < WORD_END
            cursors = cursors[has_next] + 1
            states = packed[has_next] & _STATE_MASK
        ends = offsets[offsets.searchsorted(cursors, side="right")]
        for start, end, state in zip(cursors, ends, states.tolist(), strict=True):
            for position, symbol in enumerate(symbols[start:end].tolist(), start):
                transitions[position] = packed = self._transition(state + symbol)
                state = packed & _STATE_MASK
        return transitions

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        cached_keys, transitions = self._recent.take(keys % _HASH_TABLE_SIZE, axis=0).T
        cache_misses = np.flatnonzero(cached_keys != keys)
        missing_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
        fetched = np.fromiter(map(self._transition, missing_keys.tolist()), np.int64)
        self._recent[missing_keys % _HASH_TABLE_SIZE] = np.column_stack(
            [missing_keys, fetched]
        )
        transitions[cache_misses] = fetched[inverse]
        return transitions

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            state, symbol = divmod(key, _NUM_BASE_SYMBOLS)
            self._transitions[key] = self._compile(self._pending[state] + chr(symbol))
        return self._transitions[key]

    def _compile(self, pending: str) -> int:
        """Compile a transition that emits the token prefix common to all possible continuations.

        In any continuation, the token containing the next byte starts where the remaining pending
        bytes are a proper prefix of a token. The bytes before that point are encoded independently.
        """
        common_tokens = None
        for split_index in range(len(pending) + 1):
            if pending[split_index:] in self._unfinished:
                tokens = self._merged(pending[:split_index])
                common_tokens = (
                    tokens
                    if common_tokens is None
                    else commonprefix([common_tokens, tokens])
                )
                if not common_tokens:
                    break
        prefix = "".join(common_tokens)
        if prefix not in self._emissions:
            self._emissions[prefix] = (
                len(common_tokens) << _COUNT_SHIFT | len(self._emitted) << _IDS_SHIFT
            )
            self._emitted.extend(self._ids[token] for token in common_tokens)
        suffix = pending[len(prefix) :]
        if suffix not in self._states:
            self._states[suffix] = len(self._pending) * _NUM_BASE_SYMBOLS
            self._pending.append(suffix)
        return self._emissions[prefix] | self._states[suffix]

    def _merge(self, symbols: str) -> tuple[str, ...]:
        tokens, get_rank = list(symbols), self._ranks.get
        ranks = [get_rank(pair, math.inf) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != math.inf:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], tokens[index]), math.inf
                )
            if index < len(ranks):
                ranks[index] = get_rank((tokens[index], tokens[index + 1]), math.inf)
        return tuple(tokens)
