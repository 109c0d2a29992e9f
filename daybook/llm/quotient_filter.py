"""Lossless counting quotient filters with bulk construction and merging.

Based on Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter: Making Every Bit
Count" (2017). Keys are permuted rather than hashed, and the full remainder is stored, so there are
no false positives and the keys can be enumerated.

Keys of arbitrary width are stored as a matrix with one row per 64-bit limb. The first limb (the
head) is left-aligned. Its most significant bits identify the key-space partition that a filter
covers, the next bits are the quotient, and all other bits are the remainder.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# SplitMix64 multipliers. Both are odd, so they are invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_COUNTER_DIGIT_BITS = 3


class KeyCodec(NamedTuple):
    """Invertible mapping between tuples of ``n_ids`` ids and uniformly distributed keys."""

    n_ids: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The number of bits used in each limb."""
        limb_bits = 64 // self.id_bits * self.id_bits
        total_bits = self.n_ids * self.id_bits
        return [
            min(limb_bits, total_bits - start)
            for start in range(0, total_bits, limb_bits)
        ]

    def to_keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Pack and permute id tuples, given as one array per tuple position, into keys."""
        keys = np.zeros((len(self.widths), len(ids[0])), np.uint64)
        for (limb, shift), values in zip(self._places(), ids):
            keys[limb] |= values.astype(np.uint64) << shift
        head = self._stirred(keys)
        for multiplier in _MULTIPLIERS:
            head = self._folded(
                head * np.uint64(multiplier) & _bit_mask(self.widths[0])
            )
        keys[0] = head << 64 - self.widths[0]
        return keys

    def to_ids(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into their original id tuples, one tuple per row."""
        head = keys[0] >> 64 - self.widths[0]
        for multiplier in reversed(_MULTIPLIERS):
            head = self._folded(head) * np.uint64(pow(multiplier, -1, 2**64))
            head &= _bit_mask(self.widths[0])
        packed = np.vstack([head, keys[1:]])
        packed[0] = self._stirred(packed)
        ids = [
            packed[limb] >> shift & _bit_mask(self.id_bits)
            for limb, shift in self._places()
        ]
        return np.column_stack(ids).astype(np.int64)

    def _places(self) -> Iterator[tuple[int, int]]:
        for limb, width in enumerate(self.widths):
            yield from ((limb, shift) for shift in range(0, width, self.id_bits))

    def _stirred(self, keys: np.ndarray) -> np.ndarray:
        """XOR the head with a hash of the other limbs. This operation is its own inverse."""
        tail_hash = np.zeros_like(keys[0])
        for limb in keys[1:]:
            tail_hash = (tail_hash ^ limb) * np.uint64(_MULTIPLIERS[0])
        return keys[0] ^ tail_hash >> 64 - self.widths[0]

    def _folded(self, head: np.ndarray) -> np.ndarray:
        """XOR the upper half of the head into the lower half. This operation is its own inverse."""
        return head ^ head >> (self.widths[0] + 1) // 2


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray


class QuotientFilter(NamedTuple):
    """Counting quotient filter for keys whose top ``part_bits`` bits equal ``part``.

    The ``occupieds`` bitmap marks the quotients present, and ``run_ends`` marks the last slot of
    each quotient's run. The nth run belongs to the nth occupied quotient. The filter is immutable,
    so it reserves no empty slots. A key with a count of 1 uses a single bit in ``counters``.
    """

    part: int
    part_bits: int
    quotient_bits: int
    slots: int
    occupieds: bytes
    run_ends: bytes
    remainders: list[bytes]
    counters: list[bytes]

    def tally(self, widths: Sequence[int]) -> KeyCounts:
        """Decode all keys and counts stored in the filter."""
        run_ends = np.flatnonzero(unpack_flags(self.run_ends, self.slots))
        occupied = np.flatnonzero(unpack_flags(self.occupieds, 1 << self.quotient_bits))
        quotients = np.repeat(occupied, np.diff(run_ends, prepend=-1)).astype(np.uint64)

        prefix_bits = self.part_bits + self.quotient_bits
        packed_limbs = zip(self.remainders, _remainder_widths(widths, prefix_bits))
        keys = np.vstack(
            [unpack_bits(data, width, self.slots) for data, width in packed_limbs]
        )
        keys[0] <<= 64 - widths[0]
        keys[0] |= (quotients | self.part << self.quotient_bits) << 64 - prefix_bits
        return KeyCounts(keys, _unpack_counters(self.counters, self.slots))


FILTER_SCHEMA = (
    "part long, part_bits int, quotient_bits int, slots long, occupieds binary, run_ends binary, "
    "remainders array<binary>, counters array<binary>"
)


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Count the occurrences of each distinct key. Sorts ``keys`` in place."""
    if len(keys) == 1:
        keys.sort()
    else:
        keys[:] = keys[:, np.lexsort(keys[::-1])]
    run_starts = _find_run_starts(keys)
    return KeyCounts(keys[:, run_starts], np.diff(run_starts, append=keys.shape[1]))


def merge(filters: Sequence[QuotientFilter], widths: Sequence[int]) -> KeyCounts:
    """Sum counts by key across filters. Each is presorted, so the stable sort only merges runs."""
    keys, counts = map(np.hstack, zip(*[qf.tally(widths) for qf in filters]))
    order = np.lexsort(keys[::-1])
    run_starts = _find_run_starts(keys := keys[:, order])
    return KeyCounts(keys[:, run_starts], np.add.reduceat(counts[order], run_starts))


def build_filters(
    key_counts: KeyCounts, widths: Sequence[int], part_bits: int
) -> Iterator[QuotientFilter]:
    """Yield one filter per non-empty partition of the key space."""
    parts, starts = np.unique(key_counts.keys[0] >> 64 - part_bits, return_index=True)
    partitions = zip(
        np.split(key_counts.keys, starts[1:], axis=1),
        np.split(key_counts.counts, starts[1:]),
    )
    for part, (keys, counts) in zip(parts.tolist(), partitions):
        quotient_bits = max(0, min(len(counts).bit_length(), widths[0] - part_bits))
        prefix_bits = part_bits + quotient_bits
        quotients = keys[0] >> 64 - prefix_bits & _bit_mask(quotient_bits)
        occupieds = np.zeros(1 << quotient_bits, bool)
        occupieds[quotients] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        limbs = [keys[0] >> 64 - widths[0], *keys[1:]]
        yield QuotientFilter(
            part,
            part_bits,
            quotient_bits,
            len(counts),
            pack_flags(occupieds),
            pack_flags(run_ends),
            list(map(pack_bits, limbs, _remainder_widths(widths, prefix_bits))),
            _pack_counters(counts),
        )


def pack_flags(flags: np.ndarray) -> bytes:
    """Pack boolean flags into a bitmap, eight per byte."""
    return np.packbits(flags).tobytes()


def unpack_flags(data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` flags packed by ``pack_flags``."""
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).view(bool)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack each value's low ``width`` bits as byte planes, then one bit plane per remaining bit."""
    octets = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    n_bytes, extra_bits = divmod(width, 8)
    planes = [pack_flags(octets[:, n_bytes] & 1 << bit) for bit in range(extra_bits)]
    return b"".join([octets[:, :n_bytes].T.tobytes(), *planes])


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """Decode ``count`` values packed by ``pack_bits``."""
    n_bytes, extra_bits = divmod(width, 8)
    packed = np.frombuffer(data, np.uint8)
    octets = np.zeros((count, 8), np.uint8)
    octets[:, :n_bytes] = packed[: n_bytes * count].reshape(n_bytes, count).T
    if extra_bits:
        planes = np.split(packed[n_bytes * count :], extra_bits)
        octets[:, n_bytes] = sum(
            np.unpackbits(p, count=count) << bit for bit, p in enumerate(planes)
        )
    return octets.view("<u8").ravel()


def _bit_mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _remainder_widths(widths: Sequence[int], prefix_bits: int) -> list[int]:
    return [max(0, widths[0] - prefix_bits), *widths[1:]]


def _find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(sorted_keys.shape[1], bool)
    is_run_start[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_run_start)


def _pack_counters(counts: np.ndarray) -> list[bytes]:
    """Varint-encode ``counts - 1`` as alternating buffers of continuation flags and digits."""
    remaining, packed = counts - 1, []
    while remaining.any():
        packed.append(pack_flags(remaining > 0))
        remaining = remaining[remaining > 0]
        packed.append(pack_bits(remaining, _COUNTER_DIGIT_BITS))
        remaining = remaining >> _COUNTER_DIGIT_BITS
    return packed


def _unpack_counters(packed: Sequence[bytes], slots: int) -> np.ndarray:
    counts = np.ones(slots, np.int64)
    active_slots = np.arange(slots)
    for digit_index, (flags, digits) in enumerate(zip(packed[::2], packed[1::2])):
        active_slots = active_slots[unpack_flags(flags, len(active_slots))]
        digits = unpack_bits(digits, _COUNTER_DIGIT_BITS, len(active_slots)).astype(
            np.int64
        )
        counts[active_slots] += digits << digit_index * _COUNTER_DIGIT_BITS
    return counts
