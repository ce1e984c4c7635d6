"""Static range asymmetric numeral system for token ids, over many lanes at once.

All blocks share one table of symbol frequencies.  In a block, consecutive
symbols go to neighbouring lanes, each with a state of its own, and all lanes
write to one stream of 32-bit words.  Every STEPS symbols of a lane, a block
notes all states and the place in the stream.  Decoding can begin at any of
these checkpoints, so numpy decodes all parts of a block side by side.
"""

from __future__ import annotations

import zlib

import numpy as np

BITS = 20  # frequencies add up to 1 << BITS, so there can be about a million symbols
LOW = np.uint64(1 << 31)  # the smallest state between symbols
LANES = 1024
STEPS = 256
BLOCK = 1 << 20  # symbols in a full block

_WORD = np.uint64(32)
_HEAD = np.dtype([("symbols", "<u8"), ("parts", "<u4"), ("lanes", "<u4"), ("words", "<u4"), ("crc", "<u4")])


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts of all symbols scaled to add up to 1 << BITS; each symbol that occurs keeps 1 at least."""
    used = counts > 0
    if used.sum() > 1 << BITS:
        raise ValueError("more symbols than the frequency table can hold")
    scaled = used + np.floor(counts / max(1, counts.sum()) * ((1 << BITS) - used.sum())).astype(np.int64)
    scaled[np.argmax(counts)] += (1 << BITS) - scaled.sum()
    return scaled


class Coder:
    """Encodes and decodes blocks under one table of frequencies."""

    def __init__(self, scaled: np.ndarray):
        self.size = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.filler = int(np.argmax(scaled))
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)

    def encode(self, symbols: np.ndarray) -> bytes:
        n = len(symbols)
        parts = max(1, -(-n // (LANES * STEPS)))
        lanes = max(1, -(-n // (parts * STEPS)))
        padded = np.full(parts * STEPS * lanes, self.filler, np.int64)
        padded[:n] = symbols
        size, start = (x[padded].reshape(-1, lanes) for x in (self.size, self.start))
        state = np.full(lanes, LOW)
        states, left, words, total = [], [], [], 0
        for step in range(parts * STEPS - 1, -1, -1):
            full = state >= size[step] << np.uint64(63 - BITS)
            words.append(state[full].astype("<u4"))
            total += len(words[-1])
            state[full] >>= _WORD
            quotient = state // size[step]
            state = (quotient << np.uint64(BITS)) + (state - quotient * size[step]) + start[step]
            if step % STEPS == 0:
                states.append(state.copy())
                left.append(total)
        body = b"".join([(total - np.array(left[::-1])).astype("<u4").tobytes(),
                         np.concatenate(states[::-1]).astype("<u8").tobytes(), *(x.tobytes() for x in reversed(words))])
        return np.array([(n, parts, lanes, total, zlib.crc32(body))], _HEAD).tobytes() + body

    def decode(self, block: bytes) -> np.ndarray:
        n, parts, lanes, total, crc = np.frombuffer(block, _HEAD, 1)[0].tolist()
        body = memoryview(block)[_HEAD.itemsize:]
        if zlib.crc32(body) != crc:
            raise ValueError("a block of token ids differs from its checksum")
        at = np.frombuffer(body, "<u4", parts).astype(np.int64)
        state = np.frombuffer(body, "<u8", parts * lanes, 4 * parts).reshape(parts, lanes)
        words = np.frombuffer(body, "<u4", total, 4 * parts + 8 * parts * lanes)
        out = np.empty((parts, STEPS, lanes), np.uint32)
        mask = np.uint64((1 << BITS) - 1)
        for step in range(STEPS):
            slot = state & mask
            symbol = self.symbol[slot]
            out[:, step] = symbol
            state = self.size[symbol] * (state >> np.uint64(BITS)) + slot - self.start[symbol]
            low = state < LOW
            taken = low.sum(axis=1)
            place = np.arange(taken.sum()) + np.repeat(at - (np.cumsum(taken) - taken), taken)
            state[low] = state[low] << _WORD | words[place]
            at = at + taken
        return out.reshape(-1)[:n]
