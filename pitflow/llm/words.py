"""Words of many texts at once, as numpy arrays: where each word lies and a 64-bit hash of it.

A block holds the UTF-8 bytes of several texts end to end.  Words are runs of anything but ASCII
white space (tab, line feed, vertical tab, form feed, carriage return, space) and never cross a
text's end.  Most words are shorter than eight bytes, so their bytes are their hash, scrambled, without a Python loop;
longer ones have their XXH64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are taken in blocks of about so many bytes, which keeps the arrays in the CPU's cache.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)], dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept between calls."""
    if len(_powers.get(name, ())) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that their order is as good as random."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive 64-bit values."""
    size = len(values)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, "up", size), out=total[1:])
    runs = max(0, size - n + 1)
    return mix((total[n : n + runs] - total[:runs]) * _power_table(_BASE_INVERSE, "down", size)[:runs])


class TextBlock:
    """Texts laid end to end with the places of their words."""

    def __init__(self, data: np.ndarray, text_at: np.ndarray):
        self.data, self.text_at = data, text_at
        self.n_texts = len(text_at) - 1
        inside = np.zeros(len(data) + 1, dtype=bool)
        np.logical_not(_SPACE[data], out=inside[:-1])
        first = np.empty(len(data) + 1, dtype=bool)
        first[0], first[1:] = inside[0], inside[1:] & ~inside[:-1]
        last = np.zeros(len(data) + 1, dtype=bool)  # one past a word's last byte
        last[1:] = inside[:-1] & ~inside[1:]
        cut = text_at[1:-1]  # words end where a text ends
        cut = cut[(cut > 0) & (cut < len(data))]
        first[cut] = inside[cut]
        last[cut] = inside[cut - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last)
        #: The number of words before each text; text i has words word_at[i] to word_at[i + 1].
        self.word_at = np.searchsorted(self.starts, text_at)
        self.text_of = np.repeat(np.arange(self.n_texts), np.diff(self.word_at))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range; equal bytes give equal hashes wherever they lie."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))  # the eight bytes from each place on
        size = (ends - starts).astype(np.uint64)
        out = mix(eight[starts] & _LOW_BYTES[np.minimum(size, np.uint64(7))] | size << np.uint64(56))
        long, data = np.flatnonzero(size > 7), memoryview(padded)
        out[long] = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())], dtype=np.uint64)
        return out

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are marked."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(chosen, out=total[1:])
        return np.diff(total[self.text_at])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """An Arrow string column as blocks in order.  A null counts as an empty text; a text longer
    than a block has a block of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + block_bytes, side="right")) - 1)
        yield TextBlock(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to
