"""Text columns as flat byte arrays, so that NumPy hashes every word of many texts at once.

Tasks receive texts in Arrow batches. A block is a run of rows whose texts lie end to end in one byte array; it
holds about ``BLOCK_BYTES`` bytes, or a single longer text. Memory per task therefore follows the longest text, not
the batch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# White space as the word pattern [^\x20\x09-\x0D]+ sees it.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PRIME = (1 << 31) - 1
PRIME_BASE = 1_365_091_837
PRIME_INVERSE = pow(PRIME_BASE, -1, PRIME)


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a column: their UTF-8 bytes, and where each row's text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Spans:
    """Words of a block: byte positions, and the row (from 0 within the block) that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def runs(inside: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that don't cross an edge, the start of a row's text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.concatenate(([True], ~inside[:-1])) | edge[:-1]
    after = np.concatenate((~inside[1:], [True])) | edge[1:]
    return np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1


def edges(places: np.ndarray, size: int) -> np.ndarray:
    """Marks where rows start, and the end of the last."""
    marks = np.zeros(size + 1, dtype=bool)
    marks[places] = True
    return marks


def words(block: Block, space: np.ndarray = SPACE) -> Spans:
    """Maximal runs of bytes that aren't white space; a run never crosses from one text into the next."""
    starts, ends = runs(~space[block.data], edges(block.offsets, len(block.data)))
    return Spans(starts, ends, rows_at(block, starts))


def rows_at(block: Block, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.offsets, positions, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def prime_powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo ``PRIME``."""
    out = np.ones(n, dtype=np.uint32)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, PRIME))
        for i in range(0, min(done, n - done), BLOCK_BYTES):
            part = out[i:min(i + BLOCK_BYTES, done, n - done)]
            out[done + i:done + i + len(part)] = part * step % np.uint64(PRIME)
        done *= 2
    return out


class SpanHasher:
    """64-bit hashes of any spans of an array of codes, from two running sums.

    Each sum is a polynomial over a span's codes, so equal spans hash equally wherever they stand. Modulo a power of two alone,
    some regular texts would collide whatever the base; the polynomial modulo a prime tells them apart.
    """

    tables: tuple[np.ndarray, ...] = (np.zeros(0, np.uint64),)

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        if len(SpanHasher.tables[0]) < n:
            size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            SpanHasher.tables = (powers(BASE, size), powers(INVERSE, size), prime_powers(PRIME_BASE, size),
                                 prime_powers(PRIME_INVERSE, size))
        up, self.down, prime_up, self.prime_down = SpanHasher.tables
        self.sums, self.prime_sums = np.zeros((2, n), dtype=np.uint64)
        for i in range(0, n - 1, BLOCK_BYTES):
            place = slice(i, min(i + BLOCK_BYTES, n - 1))
            after = slice(i + 1, place.stop + 1)
            terms = codes[place].astype(np.uint64) + np.uint64(1)
            np.cumsum(terms * prime_up[place] % np.uint64(PRIME), out=self.prime_sums[after])
            np.cumsum(terms * up[place], out=self.sums[after])
            self.prime_sums[after] += self.prime_sums[i]
            self.sums[after] += self.sums[i]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prime = (self.prime_sums[ends] - self.prime_sums[starts]) % np.uint64(PRIME) * self.prime_down[starts] % np.uint64(PRIME)
        return mix(mix((self.sums[ends] - self.sums[starts]) * self.down[starts]) + prime)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's lower case if it is a letter or a mark on one, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if unicodedata.category(character)[0] in "LM":
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter by itself; marks aren't."""
    return np.fromiter((unicodedata.category(chr(code))[0] == "L" for code in range(0x110000)), bool)


def code_points(block: Block) -> tuple[str, np.ndarray, np.ndarray]:
    """A block's text, its code points, and where among them each row starts and ends."""
    text = bytes(block.data).decode("utf-8")
    places = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.offsets]
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), places


class WordTable:
    """Numbers distinct words in the order in which they are met, by their 64-bit hashes.

    Most words of a text were met before. They are found at the place that their hash's first bits name; only the others,
    and words that share a place with a later one, are sorted and searched for.
    """

    PLACE_BITS = 18

    def __init__(self, bound: int):
        self.bound = bound
        self.clear()

    def clear(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.placed = np.zeros(1 << self.PLACE_BITS, np.uint64)
        self.placed_numbers = np.full(1 << self.PLACE_BITS, -1)

    def find(self, hashes: np.ndarray, forget: Callable[[], None], add: Callable[[np.ndarray], None]) -> np.ndarray:
        """The number of each word. ``add`` gets the position of one occurrence of each new word.

        A table that would grow beyond its bound is cleared first, and ``forget`` called.
        """
        places = (hashes >> np.uint64(64 - self.PLACE_BITS)).astype(np.int64)
        found = self.placed_numbers.take(places)
        rest = np.flatnonzero((self.placed.take(places) != hashes) | (found < 0))
        if not len(rest):
            return found
        distinct, first, inverse = np.unique(hashes[rest], return_index=True, return_inverse=True)
        if len(self.hashes) and len(self.hashes) + len(distinct) > self.bound:
            self.clear()
            forget()
            return self.find(hashes, forget, add)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        numbers = np.empty(len(distinct), np.int64)
        numbers[known] = self.numbers[at[known]]
        numbers[new] = len(self.hashes) + np.arange(len(new))
        if len(new):
            add(rest[first[new]])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.numbers = np.insert(self.numbers, at[new], numbers[new])
        at = places[rest[first]]
        self.placed_numbers[at] = numbers
        # Of words that share a place, the last one written stays in both tables.
        self.placed[at] = distinct
        found[rest] = numbers[inverse]
        return found
