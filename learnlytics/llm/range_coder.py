"""Adaptive range coder for token ids, in independent blocks.

Ids are cut into blocks of BLOCK. Every block starts with an empty model and
carries a checksum, so it can be read alone and damage stays within it. All
blocks of a call are coded side by side, one id of each at a time.

For each id the model predicts the id that last followed the two ids before
(order 2) and the one that last followed the id before (order 1). A symbol says
which prediction holds, or else how many bits the id has (order 0); its lower
bits then follow. Symbol odds mix the counts of the block so far with those
seen in the same situation: whether predictions agree, and how the last id was
coded.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
MOST_BITS = 20
SYMBOLS = 3 + MOST_BITS
SLOTS = 1024
TOP, BOTTOM = np.uint64(1 << 56), np.uint64(1 << 48)
MAGIC = b"TIDS1\0\0\0"
#: Shares of a block's symbols: symbol s lies between columns s and s + 1, and the columns after the last one are never reached.
COLUMNS = 32
ROW = np.dtype((np.void, 2 * COLUMNS))  # to store a row at once
_COLUMN = np.arange(COLUMNS)
EQUAL = np.where(_COLUMN <= SYMBOLS, _COLUMN, (1 << 16) - 1).astype(np.uint16)
#: What one more count of a symbol adds to each column.
STEPS = np.where((_COLUMN > np.arange(SYMBOLS)[:, None]) & (_COLUMN <= SYMBOLS), 4, 0).astype(np.uint16)
BYTES = np.uint64(0x0101010101010101)
#: For each symbol, the highest bit of its ids, and how many lower bits follow.
HIGH = np.array([0, 0, 0, *(1 << bit for bit in range(MOST_BITS))], np.uint64)
FREE = np.array([0, 0, 0, *range(MOST_BITS)], np.uint64)
#: Blocks whose symbols are found together, so that the arrays stay small.
AT_ONCE = 64


class _Odds:
    """Symbol odds of every block, as running totals over the symbols."""

    def __init__(self, lanes: int):
        self.cases, self.columns = np.arange(lanes) * 6, np.arange(lanes) * COLUMNS
        self.overall = np.tile(EQUAL, (lanes, 1))
        self.local = np.zeros((lanes * 6, COLUMNS), np.uint16)

    def ends(self, cases: np.ndarray) -> np.ndarray:
        """Where the symbols' shares begin and end, in the situation that each block is in."""
        self.case = self.cases + cases
        self.seen = self.local.take(self.case, axis=0)
        return self.overall + self.seen

    def share(self, unit: np.ndarray, ends: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and width of each block's symbol in its interval."""
        at, ends = self.columns + symbols, ends.reshape(-1)
        low = ends.take(at)
        at += 1
        return low * unit, (ends.take(at) - low) * unit

    def learn(self, symbols: np.ndarray) -> None:
        steps = STEPS.take(symbols, axis=0)
        self.overall += steps
        steps *= 4
        self.seen += steps
        self.local.view(ROW)[self.case] = self.seen.view(ROW)


def _last_followers(slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each id of each block (a row), the last earlier id with the same slot, or else 0."""
    keys = slots.astype(np.uint32) << np.uint32(10)
    keys |= np.arange(BLOCK, dtype=np.uint32)
    keys.sort(axis=1)
    at = (keys & np.uint32(BLOCK - 1)) + np.arange(0, ids.size, BLOCK)[:, None]
    out = np.zeros(ids.size, ids.dtype)
    out[at[:, 1:].reshape(-1)] = (ids.reshape(-1).take(at[:, :-1]) * ((keys[:, 1:] ^ keys[:, :-1]) < BLOCK)).reshape(-1)
    return out.reshape(ids.shape)


def _symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol and situation of each id of whole blocks, and its lower bits. All ids are known here, so no step waits for another."""
    last, before = np.zeros_like(ids), np.zeros_like(ids)
    last[:, 1:], before[:, 2:] = ids[:, :-1], ids[:, :-2]
    one = _last_followers(last & (SLOTS - 1), ids)
    two = _last_followers((last * 31 + before * 17) & (SLOTS - 1), ids)
    bits = np.frexp(ids.astype(np.float32))[1]  # exact up to 24 bits
    symbols = np.where(ids == two, 0, np.where(ids == one, 1, 2 + bits)).astype(np.uint8)
    cases = np.full(ids.shape, 4, np.uint8)
    cases[:, 1:] = np.minimum(symbols[:, :-1], 2) * 2
    cases += one == two
    return symbols, cases, np.where(symbols > 2, ids ^ (1 << np.maximum(bits - 1, 0)), 0)  # the highest bit is known


class _Interval:
    """The coder's interval in every block; a byte leaves once it is certain."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.width = np.full(lanes, ~np.uint64(0))

    def narrow(self, offset: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take a part of the interval; the upper bits that leave it, and how many of them do (whole bytes, 7 at most)."""
        low = self.low + offset
        open_bits = low ^ (low + width)
        open_bits &= ~(open_bits >> np.uint64(1))  # so that the float is not rounded up to the next power of two
        gone = (np.uint64(1086) - (open_bits.astype(np.float64).view(np.uint64) >> np.uint64(52))) & np.uint64(56)
        width = width << gone
        at = np.flatnonzero(width < BOTTOM)
        rest, narrow, more = low[at] << gone[at], width[at], gone[at]
        while len(at):  # too narrow though no byte is certain: cut the interval where one becomes so
            sure = (rest ^ (rest + narrow)) < TOP
            narrow = np.where(sure, narrow, (~rest + np.uint64(1)) & (BOTTOM - np.uint64(1))) << np.uint64(8)
            rest, more = rest << np.uint64(8), more + np.uint64(8)
            width[at], gone[at] = narrow, more
            again = ((rest ^ (rest + narrow)) < TOP) | (narrow < BOTTOM)
            at, rest, narrow, more = at[again], rest[again], narrow[again], more[again]
        self.low, self.width = low << gone, width
        return low, gone


def _sizes(count: int) -> np.ndarray:
    full, rest = divmod(count, BLOCK)
    return np.array([BLOCK] * full + [rest] * (rest > 0), np.int64)


def encode(ids: np.ndarray) -> bytes:
    """Header, then the block table (bytes, checksum of the ids), then the blocks."""
    return encode_all([ids])[0]


def encode_all(parts: list[np.ndarray]) -> list[bytes]:
    """Encode each part by itself, with the blocks of all parts side by side."""
    if any(len(ids) and (ids.min() < 0 or ids.max() >= 1 << MOST_BITS) for ids in parts):
        raise ValueError(f"token ids must lie in 0..{(1 << MOST_BITS) - 1}")
    blocks = [_sizes(len(ids)) for ids in parts]
    sizes = np.concatenate([np.zeros(0, np.int64), *blocks])
    lanes = len(sizes)
    padded, row = np.zeros((lanes, BLOCK), np.int32), 0
    for ids, some in zip(parts, blocks):
        padded[row : row + len(some)].reshape(-1)[: len(ids)] = ids
        row += len(some)
    symbols, cases, rests = np.zeros((BLOCK, lanes), np.uint8), np.zeros((BLOCK, lanes), np.uint8), np.zeros((BLOCK, lanes), np.int32)
    for at in range(0, lanes, AT_ONCE):
        some = slice(at, at + AT_ONCE)
        symbols[:, some], cases[:, some], rests[:, some] = (x.T for x in _symbols(padded[some]))
    odds, interval = _Odds(lanes), _Interval(lanes)
    # What leaves the interval at each step; all that is left of it leaves at the end.
    left, gone = np.zeros((BLOCK + 1, lanes), np.uint64), np.full((BLOCK + 1, lanes), 8, np.uint8)
    for step in range(BLOCK if lanes else 0):
        now = symbols[step].astype(np.int64)
        ends = odds.ends(cases[step])
        start, width = odds.share(interval.width // ends[:, SYMBOLS], ends, now)
        width >>= FREE.take(now)
        start += rests[step].astype(np.uint64) * width
        left[step], bits = interval.narrow(start, width)
        gone[step] = bits >> np.uint64(3)
        odds.learn(now)
    left[BLOCK] = interval.low
    del symbols, cases, rests
    filled = gone.sum(axis=0, dtype=np.int64)
    stops = np.cumsum(filled)
    out = np.zeros(int(filled.sum()), np.uint8)
    for at in range(0, lanes, AT_ONCE):
        bytes_left = left[:, at : at + AT_ONCE].T.astype(">u8", order="C").view(np.uint8).reshape(-1)
        most = gone[:, at : at + AT_ONCE].T.reshape(-1)
        end = stops[min(at + AT_ONCE, lanes) - 1]
        first = np.arange(0, 8 * len(most), 8) - np.cumsum(most, dtype=np.int64) + most
        out[stops[at] - filled[at] : end] = bytes_left.take(np.repeat(first, most) + np.arange(end - stops[at] + filled[at]))
    sums = [zlib.crc32(row[:n].astype("<u4").tobytes()) for row, n in zip(padded, sizes)]
    table = np.stack([filled, np.array(sums, np.int64)], axis=1).astype("<u4")
    found, row = [], 0
    for ids, some in zip(parts, blocks):
        to = row + len(some)
        body = out[stops[row] - filled[row] : stops[to - 1]].tobytes() if len(some) else b""
        found.append(MAGIC + len(ids).to_bytes(8, "little") + table[row:to].tobytes() + body)
        row = to
    return found


def decode(data: bytes) -> np.ndarray:
    """The ids; fails if a block does not match its checksum."""
    return decode_all([data])[0]


def decode_all(parts: list[bytes]) -> list[np.ndarray]:
    """The ids of each part, with the blocks of all parts side by side."""
    if any(data[:8] != MAGIC for data in parts):
        raise ValueError("not a token id segment")
    blocks = [_sizes(int.from_bytes(data[8:16], "little")) for data in parts]
    tables = [np.frombuffer(data, "<u4", 2 * len(some), 16).reshape(-1, 2).astype(np.int64) for data, some in zip(parts, blocks)]
    offsets = np.cumsum([0, *(len(data) for data in parts)])
    places = [offset + 16 + 8 * len(table) + np.cumsum(table[:, 0]) - table[:, 0] for offset, table in zip(offsets, tables)]
    sizes, at = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (blocks, places))
    lanes = len(sizes)
    # The eight bytes from each place on, as one number.
    body = np.frombuffer(b"".join(parts) + bytes(16), np.uint8)
    ahead = np.ndarray(len(body) - 8, ">u8", body, strides=(1,)).astype(np.uint64)
    odds, interval = _Odds(lanes), _Interval(lanes)
    slots = np.arange(lanes) * SLOTS
    after_one, after_two = np.zeros(lanes * SLOTS, np.int32), np.zeros(lanes * SLOTS, np.int32)
    last, before, kind = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32), np.full(lanes, 4)
    out = np.zeros((BLOCK, lanes), np.int32)
    inside = ahead.take(at, mode="clip")  # how far the code lies above the interval's lower end
    at += 8
    for step in range(BLOCK if lanes else 0):
        slot_one = slots + (last & (SLOTS - 1))
        slot_two = slots + ((last * 31 + before * 17) & (SLOTS - 1))
        one, two = after_one.take(slot_one), after_two.take(slot_two)
        kind += one == two
        ends = odds.ends(kind)
        total = ends[:, SYMBOLS]
        unit = interval.width // total
        value = np.minimum(inside // unit, total - np.uint16(1)).astype(np.uint16)
        below = (ends <= value[:, None]).view(np.uint64)  # a byte for each column
        symbols = ((below[:, 0] + below[:, 1] + below[:, 2]) * BYTES >> np.uint64(56)).astype(np.int64) - 1
        start, width = odds.share(unit, ends, symbols)
        free = FREE.take(symbols)
        width >>= free
        inside -= start
        high = HIGH.take(symbols)
        rest = np.minimum(inside // width, high - (high > 0))
        offset = rest * width
        inside -= offset
        start += offset
        _, gone = interval.narrow(start, width)
        inside <<= gone
        inside |= ahead.take(at, mode="clip") >> (np.uint64(56) - gone) >> np.uint64(8)
        at += (gone >> np.uint64(3)).view(np.int64)
        now = (high | rest).astype(np.int32)
        np.copyto(now, one, where=symbols == 1)
        np.copyto(now, two, where=symbols == 0)
        out[step] = after_one[slot_one] = after_two[slot_two] = now
        odds.learn(symbols)
        before, last, kind = last, now, np.minimum(symbols, 2) * 2
    del after_one, after_two, ahead
    out, found, row = np.ascontiguousarray(out.T), [], 0
    for some, table in zip(blocks, tables):
        for ids, n, want in zip(out[row : row + len(some)], some, table[:, 1]):
            if zlib.crc32(ids[:n].astype("<u4").tobytes()) != want:
                raise ValueError("a block does not match its checksum")
        found.append(out[row : row + len(some)].reshape(-1)[: int(some.sum())])
        row += len(some)
    return found
