"""Compression of token ids: predictions from the ids before, mixed by how often they came true, drive a range coder.

Ids are cut into blocks of equal length, the last one filled up with zeros. All blocks of a call are coded side by side, one
id of each at a time, so that NumPy works on as many ids at once as there are blocks.

The next id is predicted from the last two ids (order 2) and from the last one (order 1): the id that followed them last
time in the block. How far a prediction is trusted depends on how often both held in a row, and on whether they agree. What
is left goes to order 0: frequent ids have a share of the range each, and others one for their high bytes, while their low
bytes are stored as they are. Vocabularies number frequent tokens first.

The shares are counted over all blocks before they are coded, and stored with them. So neither side has to keep them up to
date. Numbers of the coder are whole and below 2**53; they are kept as doubles, which divide faster.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"ids2"
BLOCK_IDS = 1024

SLOT_BITS = 9
SLOT_MASK = (1 << SLOT_BITS) - 1
# A streak of right predictions counts up to 3. Both orders' streaks and whether they agree make a context.
STREAK_BITS, LONGEST_STREAK, CONTEXTS = 2, 3, 32
# What happened in a context: order 2 was right, only order 1 was, or none.
EVENTS, PLAIN = 3, 2
# Ids below this have a share of their own in order 0.
FREQUENT_IDS = 1024
# The parts that the range is cut into, for events and for order 0.
EVENT_PARTS, ID_PARTS = 1 << 12, 1 << 15

DIGIT_BITS = 16
DIGIT = 1 << DIGIT_BITS
LEAST_RANGE, FULL_RANGE = float(1 << 32), float((1 << 48) - 1)


class DamagedBlock(ValueError):
    """Coded ids that were cut off or changed."""


class Followers:
    """The ids that followed the last one and the last two, for every block."""

    def __init__(self, blocks: int):
        self.recent = np.zeros((2, blocks), np.int64)
        self.tables = np.arange(2 * blocks).reshape(2, blocks) << SLOT_BITS
        # The id that followed, and in the lowest bits the streak.
        self.followed = np.zeros(2 * blocks << SLOT_BITS, np.int32)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids predicted by orders 1 and 2, and the contexts."""
        self.places = self.tables + (self.recent & SLOT_MASK)
        found = self.followed.take(self.places)
        self.guesses, self.streaks = found >> STREAK_BITS, found & LONGEST_STREAK
        agree = self.guesses[0] == self.guesses[1]
        return self.guesses, (agree * 4 + self.streaks[1]) * 4 + self.streaks[0]

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Take in the next ids; returns which predictions were right."""
        right = self.guesses == ids
        self.followed[self.places] = (ids << STREAK_BITS) + np.minimum(self.streaks + 1, LONGEST_STREAK) * right
        self.recent[1] = self.recent[0] * 31 + ids * 997
        self.recent[0] = ids
        return right


def shares_of(counts: np.ndarray, parts: int) -> np.ndarray:
    """Cut ``parts`` in proportion to each row of counts; what was counted gets one part at least."""
    shares = counts * (parts - counts.shape[1]) // np.maximum(counts.sum(axis=1, keepdims=True), 1) + (counts > 0)
    shares[np.arange(len(shares)), shares.argmax(axis=1)] += parts - shares.sum(axis=1)
    return shares


def starts_of(shares: np.ndarray) -> np.ndarray:
    return np.cumsum(shares, axis=1) - shares


def low_bytes(largest: int) -> int:
    """How many bytes of a rare id are stored as they are; what is left has at most 8 bits."""
    return max(1, (largest.bit_length() - 1) // 8)


def shape_of(count: int) -> tuple[int, int]:
    """Number and length of the blocks for so many ids."""
    blocks = max(1, -(-count // BLOCK_IDS))
    return blocks, -(-count // blocks)


def compress(ids: np.ndarray) -> bytes:
    """Coded ids: a header with a checksum, the shares, each block's length, the blocks, and low bytes. Ids are below 2**28."""
    count, largest = len(ids), int(np.max(ids, initial=0))
    blocks, length = shape_of(count)
    grid = np.zeros(blocks * length, np.int32)
    grid[:count] = ids
    # From here on a row holds one id of each block.
    grid = np.ascontiguousarray(grid.reshape(blocks, length).T)

    model, happened = Followers(blocks), np.empty(grid.shape, np.uint8)
    for current, out in zip(grid, happened):
        _, contexts = model.predict()
        right = model.learn(current)
        out[:] = contexts * EVENTS + np.where(right[1], 0, PLAIN - right[0])
    event_shares = shares_of(np.bincount(happened.ravel(), minlength=CONTEXTS * EVENTS).reshape(CONTEXTS, EVENTS), EVENT_PARTS)

    plain = happened % EVENTS == PLAIN
    columns, left = np.nonzero(plain)[1], grid[plain]
    ends = np.cumsum(plain.sum(axis=1)).tolist()
    rare, shift = left >= FREQUENT_IDS, 8 * low_bytes(largest)
    lows = left[rare].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :shift // 8]
    classes = np.where(rare, FREQUENT_IDS + (left >> shift), left)
    id_shares = shares_of(np.bincount(classes, minlength=FREQUENT_IDS + (largest >> shift) + 1)[None], ID_PARTS)

    low, width = np.zeros(blocks), np.full(blocks, FULL_RANGE)
    digits, used = np.zeros((blocks, 2 * length + 2), np.int32), np.zeros(blocks, np.int64)
    event_start, event_share, id_start, id_share = (
        x.ravel().astype(float) for x in (starts_of(event_shares), event_shares, starts_of(id_shares), id_shares))
    begin = 0
    for events, end in zip(happened, ends):
        unit = np.floor(width / EVENT_PARTS)
        low += unit * event_start.take(events)
        width = unit * event_share.take(events)
        rows, found = columns[begin:end], classes[begin:end]
        unit = np.floor(width.take(rows) / ID_PARTS)
        low[rows] += unit * id_start.take(found)
        width[rows] = unit * id_share.take(found)
        begin = end
        # Move full digits out.
        full = np.flatnonzero(width < LEAST_RANGE)
        while len(full):
            moved, place = low.take(full), used.take(full)
            digit = np.floor(moved / LEAST_RANGE)
            digits[full, place] = digit
            used[full] = place + 1
            low[full] = (moved - digit * LEAST_RANGE) * DIGIT
            narrow = width.take(full) * DIGIT
            width[full] = narrow
            full = full[narrow < LEAST_RANGE]

    # Two last digits that lie within what is left of the range, whatever is read after them.
    rest, rows = np.ceil(low / DIGIT).astype(np.int64), np.arange(blocks)
    digits[rows, used], digits[rows, used + 1] = rest // DIGIT, rest % DIGIT
    used += 2
    digits = digits[:, :used.max()]
    while (over := digits >> DIGIT_BITS).any():
        digits &= DIGIT - 1
        digits[:, :-1] += over[:, 1:]
    coded = digits[np.arange(digits.shape[1]) < used[:, None]].astype("<u2")
    shares = zlib.compress(np.concatenate((event_shares.ravel(), id_shares.ravel())).astype("<u2").tobytes())
    header = np.array([count, largest, blocks, len(shares)], "<u4").tobytes()
    body = header + shares + used.astype("<u2").tobytes() + coded.tobytes() + lows.tobytes()
    return MAGIC + body + zlib.crc32(body).to_bytes(4, "little")


def decompress(data: bytes) -> np.ndarray:
    """The ids behind ``compress``; raises ``DamagedBlock`` if they don't match their checksum."""
    if data[:4] != MAGIC or len(data) < 24:
        raise DamagedBlock("not a file of coded ids")
    if zlib.crc32(memoryview(data)[4:-4]) != int.from_bytes(data[-4:], "little"):
        raise DamagedBlock("coded ids don't match their checksum")
    count, largest, blocks, size = np.frombuffer(data, "<u4", 4, 4).tolist()
    length, stored = shape_of(count)[1], low_bytes(largest)
    shares = np.frombuffer(zlib.decompress(data[20:20 + size]), "<u2").astype(np.int64)
    event_shares, id_shares = shares[:CONTEXTS * EVENTS].reshape(CONTEXTS, EVENTS), shares[None, CONTEXTS * EVENTS:]
    used = np.frombuffer(data, "<u2", blocks, 20 + size).astype(np.int64)
    at = 20 + size + 2 * blocks
    coded = np.append(np.frombuffer(data, "<u2", used.sum(), at), [0, 0]).astype(float)
    raw = np.frombuffer(data, np.uint8, len(data) - 4 - at - 2 * used.sum(), at + 2 * used.sum()).reshape(-1, stored)
    lows = np.zeros((len(raw), 4), np.uint8)
    lows[:, :stored] = raw
    lows, shift = lows.view("<i4").ravel(), 8 * stored

    event_start, event_share, id_start, id_share = (
        x.ravel().astype(float) for x in (starts_of(event_shares), event_shares, starts_of(id_shares), id_shares))
    # What each part of the range stands for.
    event_at = np.repeat(np.arange(CONTEXTS * EVENTS, dtype=np.uint8), event_shares.ravel())
    id_at = np.repeat(np.arange(id_shares.size, dtype=np.int32), id_shares[0])
    model, grid = Followers(blocks), np.empty((length, blocks), np.int32)
    # How far the coded number lies above the low end of the range.
    read = np.cumsum(used) - used
    above, width = (coded[read] * DIGIT + coded[read + 1]) * DIGIT + coded[read + 2], np.full(blocks, FULL_RANGE)
    read, begin = read + 3, 0
    for out in grid:
        guesses, contexts = model.predict()
        unit = np.floor(width / EVENT_PARTS)
        events = event_at.take(contexts * EVENT_PARTS + (above / unit).astype(np.int64))
        above -= unit * event_start.take(events)
        width = unit * event_share.take(events)
        events = events - contexts * EVENTS
        out[:] = np.where(events == 0, guesses[1], guesses[0])
        rows = np.flatnonzero(events == PLAIN)
        unit, over = np.floor(width.take(rows) / ID_PARTS), above.take(rows)
        found = id_at.take((over / unit).astype(np.int64))
        above[rows] = over - unit * id_start.take(found)
        width[rows] = unit * id_share.take(found)
        rare = np.flatnonzero(found >= FREQUENT_IDS)
        end = begin + len(rare)
        found[rare] = ((found[rare] - FREQUENT_IDS) << shift) + lows[begin:end]
        out[rows], begin = found, end
        model.learn(out)
        full = np.flatnonzero(width < LEAST_RANGE)
        while len(full):
            place, narrow = read.take(full), width.take(full) * DIGIT
            above[full] = above.take(full) * DIGIT + coded.take(place)
            read[full], width[full] = place + 1, narrow
            full = full[narrow < LEAST_RANGE]
    return grid.T.ravel()[:count].astype("<u4")
