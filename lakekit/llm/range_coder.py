"""A context-mixing range coder for token ids, run over many blocks at once.

Each block starts from a fresh state and can be decoded alone, so blocks advance side by
side: one numpy operation does the same step for all of them.

Three predictors vote for the next id.  Order 2 and order 1 name the id that last followed
the two ids or the one id before it, with a confidence of 0 to 3; order 0 knows how common
each id is in the segment.  How much of the interval each gets is learnt in the block, for
every combination of confidences.

A segment is ``HEADER``, the order-0 table (zlib: count of ids, ids, frequencies), two
32-bit numbers for each block (16-bit words of data; CRC-32 of its ids), and the blocks' words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOKS"
HEADER = "<4sIII"  # magic, ids, ids per block, bytes of the order-0 table
MIX_BITS, ID_BITS = 12, 18
MIX, IDS = 1 << MIX_BITS, 1 << ID_BITS
SLOTS = 1024
SETTLED, LEAST = np.uint64(1 << 48), np.uint64(1 << 32)
WORD = np.uint64(16)


def _frequencies(ids: np.ndarray) -> np.ndarray:
    """How much of the order-0 interval each id gets: in proportion, and at least 1 if it occurs."""
    counts = np.bincount(ids, minlength=1).astype(np.int64)
    present = counts > 0
    share = np.where(present, 1 + counts * (IDS - present.sum()) // counts.sum(), 0)
    share[np.argmax(share)] += IDS - share.sum()
    return share


class _Mixer:
    """The predictors and their weights, for each of ``lanes`` blocks.

    Whether a guess was right is kept as 0 or 1: multiplying by it takes less time than choosing by a mask.
    """

    def __init__(self, lanes: int, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.int32)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.int32)
        self.tables = np.zeros((2, lanes * SLOTS), dtype=np.int32)
        first = np.repeat(np.array([16, 512, 1536, 2560], dtype=np.int32), 2)
        self.weight_1 = np.tile(np.tile(first, 4), lanes)  # the state is confidence 2, confidence 1, whether they agree
        self.weight_2 = np.tile(np.repeat(first[::2], 8), lanes)
        self.slot_base, self.state_base = np.arange(lanes) * SLOTS, np.arange(lanes) * 32
        self.last = self.before = np.zeros(lanes, dtype=np.int32)

    def predict(self) -> None:
        hashed = self.last * 40503  # may wrap around: only low bits count
        self.at_1 = ((hashed >> 4) & (SLOTS - 1)).astype(np.int64) + self.slot_base
        self.at_2 = (((hashed + self.before * 60493) >> 3) & (SLOTS - 1)).astype(np.int64) + self.slot_base
        self.entry_1, self.entry_2 = self.tables[0].take(self.at_1), self.tables[1].take(self.at_2)
        self.guess_1, self.guess_2 = self.entry_1 & 0xFFFF, self.entry_2 & 0xFFFF
        self.sure_1, self.sure_2 = self.entry_1 >> 16, self.entry_2 >> 16
        state = self.sure_2 * 8 + self.sure_1 * 2 + (self.guess_1 == self.guess_2).astype(np.int32)
        self.state = state.astype(np.int64) + self.state_base
        self.raw_1 = self.weight_1.take(self.state)
        self.part_2 = self.weight_2.take(self.state)
        self.part_1 = np.maximum(((MIX - self.part_2) * self.raw_1) >> MIX_BITS, 1)
        self.both = self.part_2 + self.part_1

    def interval(self, ids: np.ndarray, hit_2: np.ndarray, hit_1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' intervals out of 2**30."""
        miss = 1 - hit_2 - hit_1
        start = self.part_2 * (1 - hit_2) + self.part_1 * miss
        width = self.part_2 * hit_2 + self.part_1 * hit_1 + (MIX - self.both) * miss
        return ((start << ID_BITS) + width * (self.start.take(ids) * miss),
                width * (IDS + (self.frequency.take(ids) - IDS) * miss))

    def learn(self, ids: np.ndarray, hit_2: np.ndarray, hit_1: np.ndarray) -> None:
        weight = self.part_2 + ((hit_2 * MIX - self.part_2) >> 4)
        self.weight_2[self.state] = np.minimum(np.maximum(weight, 8), MIX - 128)
        weight = self.raw_1 + ((hit_1 * MIX - self.raw_1) >> 4) * (1 - hit_2)
        self.weight_1[self.state] = np.minimum(np.maximum(weight, 8), MIX - 128)
        right_1 = (self.guess_1 == ids).astype(np.int32)
        for table, at, entry, sure, right in ((self.tables[0], self.at_1, self.entry_1, self.sure_1, right_1),
                                              (self.tables[1], self.at_2, self.entry_2, self.sure_2, hit_2)):
            # A right guess gets surer, up to 3; a wrong one less sure, and below 1 the id takes its place.
            fresh = ((np.minimum(sure, 2) * right + 1) << 16) + ids
            stays = (sure > 1).astype(np.int32) * (1 - right)
            table[at] = fresh + (entry - 0x10000 - fresh) * stays
        self.before, self.last = self.last, ids


def _unsettled(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lanes whose first word is final or whose interval is too small, and the interval they go on with."""
    settled = (low ^ (low + width)) < SETTLED
    at = np.flatnonzero(settled | (width < LEAST))
    low, width = low.take(at), width.take(at)
    final = settled.take(at)
    if not final.all():
        # Where the interval is small but straddles a word's edge, it ends at that edge.
        width = np.where(final, width, (~low + np.uint64(1)) & (LEAST - np.uint64(1)))
    return at, low, width


def encode(ids: np.ndarray, block: int = 1024) -> bytes:
    """A segment of ``ids`` (each below 65536) in blocks of ``block`` ids."""
    if not len(ids):
        return struct.pack(HEADER, MAGIC, 0, block, 0)
    if int(ids.max()) > 0xFFFF:
        raise ValueError("ids must be below 65536")
    frequencies = _frequencies(ids)
    lanes = -(-len(ids) // block)
    steps = min(block, len(ids))
    padded = np.full(lanes * steps, ids[0], dtype=np.uint16)  # the last block is filled up with an id that occurs
    padded[: len(ids)] = ids
    rows = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    mixer = _Mixer(lanes, frequencies)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, np.iinfo(np.uint64).max, dtype=np.uint64)
    room = 3 * steps + 4
    words, first_word = np.zeros(lanes * room, dtype="<u2"), np.arange(lanes) * room
    next_word = first_word.copy()
    for row in rows:
        now = row.astype(np.int32)
        mixer.predict()
        hit_2 = (now == mixer.guess_2).astype(np.int32)
        hit_1 = (now == mixer.guess_1).astype(np.int32) * (1 - hit_2)
        start, size = mixer.interval(now, hit_2, hit_1)
        mixer.learn(now, hit_2, hit_1)
        unit = width >> np.uint64(MIX_BITS + ID_BITS)
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        at, rest_low, rest = _unsettled(low, width)
        while len(at):
            place = next_word.take(at)
            words[place] = rest_low >> np.uint64(48)
            next_word[at] = place + 1
            rest_low, rest = rest_low << WORD, rest << WORD
            low[at], width[at] = rest_low, rest
            more, rest_low, rest = _unsettled(rest_low, rest)
            at = at.take(more)
    for shift in (48, 32, 16, 0):
        words[next_word] = (low >> np.uint64(shift)) & np.uint64(0xFFFF)
        next_word += 1
    used = next_word - first_word
    known = np.flatnonzero(frequencies)
    table = zlib.compress(struct.pack("<I", len(known)) + known.astype("<u2").tobytes() + frequencies[known].astype("<u4").tobytes())
    sums = [zlib.crc32(ids[i: i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)]
    index = np.stack([used, np.array(sums)], axis=1).astype("<u4").tobytes()
    return b"".join([struct.pack(HEADER, MAGIC, len(ids), block, len(table)), table, index,
                     words.reshape(lanes, room)[np.arange(room) < used[:, None]].tobytes()])


def decode(data: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or of some of its blocks; raises ValueError where a checksum fails."""
    magic, total, block, table_size = struct.unpack_from(HEADER, data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not total:
        return np.zeros(0, dtype=np.uint32)
    at = struct.calcsize(HEADER) + table_size
    table = zlib.decompress(data[struct.calcsize(HEADER): at])
    n = struct.unpack_from("<I", table)[0]
    frequencies = np.zeros(1 << 16, dtype=np.int64)
    known = np.frombuffer(table, "<u2", n, 4).astype(np.int64)
    frequencies[known] = np.frombuffer(table, "<u4", n, 4 + 2 * n)
    id_at = np.repeat(known.astype(np.uint16), frequencies[known])
    lanes, steps = -(-total // block), min(block, total)
    index = np.frombuffer(data, "<u4", 2 * lanes, at).reshape(-1, 2).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=at + 8 * lanes), np.zeros(4, dtype="<u2")]).astype(np.uint64)
    chosen = np.arange(lanes)[blocks]
    next_word = (np.cumsum(index[:, 0]) - index[:, 0])[chosen]

    count = len(chosen)
    mixer = _Mixer(count, frequencies)
    low, width = np.zeros(count, dtype=np.uint64), np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    code = np.zeros(count, dtype=np.uint64)
    for _ in range(4):
        code = (code << WORD) | words[next_word]
        next_word += 1
    out = np.zeros((steps, count), dtype=np.uint32)
    for step in range(steps):
        mixer.predict()
        unit = width >> np.uint64(MIX_BITS + ID_BITS)
        value = np.minimum((code - low) // unit, np.uint64(MIX * IDS - 1)).astype(np.int32)
        part = value >> ID_BITS
        both = mixer.both
        hit_2 = (part < mixer.part_2).astype(np.int32)
        hit_1 = (part < both).astype(np.int32) - hit_2
        inner = np.minimum(np.maximum((value - (both << ID_BITS)) // (MIX - both), 0), IDS - 1)
        now = id_at.take(inner) * (1 - hit_2 - hit_1) + mixer.guess_1 * hit_1 + mixer.guess_2 * hit_2
        start, size = mixer.interval(now, hit_2, hit_1)
        mixer.learn(now, hit_2, hit_1)
        out[step] = now
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        at, rest_low, rest = _unsettled(low, width)
        while len(at):
            place = next_word.take(at)
            code[at] = (code.take(at) << WORD) | words.take(place, mode="clip")
            next_word[at] = place + 1
            rest_low, rest = rest_low << WORD, rest << WORD
            low[at], width[at] = rest_low, rest
            more, rest_low, rest = _unsettled(rest_low, rest)
            at = at.take(more)
    parts = [out[: min(block, total - i * block), k] for k, i in enumerate(chosen.tolist())]
    for i, ids in zip(chosen.tolist(), parts):
        if zlib.crc32(ids.astype("<u4").tobytes()) != index[i, 1]:
            raise ValueError(f"block {i} is damaged")
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
