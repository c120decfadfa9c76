"""Static rANS entropy coding (range asymmetric numeral systems; Duda, 2013) with interleaved coders (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i mod n_lanes``. Each lane has a 64-bit state, all lanes share one stream of
32-bit words, and each vectorised NumPy step advances all lanes.
"""

import numpy as np

from roofatlas.llm.arrays import lengths_to_offsets

_WORD_BITS = 32
_MIN_STATE = 1 << 31
_MIN_PRECISION = 20
_MAX_LANES = 2048
# Storing a lane's state takes eight bytes, so short blocks use fewer lanes.
_SYMBOLS_PER_LANE = 512


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that sum to a power of two, with a minimum of 1 for every observed symbol."""
    observed = counts > 0
    total = 1 << max(_MIN_PRECISION, int(observed.sum()).bit_length() + 2)
    frequencies = (counts / max(counts.sum(), 1) * (total - observed.sum())).astype(
        np.int64
    ) + observed
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table from `scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._below = lengths_to_offsets(frequencies).astype(np.uint64)
        self._precision = int(self._below[-1]).bit_length() - 1
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_of_slot = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block and return the decoder's initial lane states and the stream of 32-bit words."""
        n_lanes = min(len(symbols) // _SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(n_lanes, _MIN_STATE, "<u8")
        words = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            lane_symbols = symbols[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self._frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("a symbol has no frequency in the table")
            renorm_lanes = np.flatnonzero(state >> (63 - self._precision) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision) + remainder + self._below[lane_symbols]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        states = states.copy()
        symbols = np.empty(n_symbols, "<u4")
        n_read = 0
        for offset in range(0, n_symbols, len(states)):
            state = states[: n_symbols - offset]
            slot = state & ((1 << self._precision) - 1)
            lane_symbols = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(lane_symbols)] = lane_symbols
            state[:] = (
                self._frequencies[lane_symbols] * (state >> self._precision)
                + slot
                - self._below[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            if n_read + len(renorm_lanes) > len(words):
                raise ValueError("the block ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[n_read : n_read + len(renorm_lanes)]
            )
            n_read += len(renorm_lanes)
        if n_read != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the block does not fit the frequency table")
        return symbols
