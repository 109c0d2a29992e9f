"""Vectorised word shingling and MinHash computation for batches of texts.

Shingles are stored as 64-bit hashes. For two sets of 10,000 shingles each, a hash collision
miscounts the overlap by one shingle about once in 10^11 comparisons.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.batches import flat_bytes, sizes_to_offsets, positions_within

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array with per-text offsets.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    word_hashes, n_words = _hash_words(texts)
    # Pad each text with zeros so that shingles never cross a text boundary.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width - 1), 0)
    window_hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        window_hashes *= _GOLDEN
        window_hashes += padded[step : step + len(window_hashes)]

    sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    starts = sizes_to_offsets(n_words + width - 1)[:-1]
    shingles = _mix_hash(
        window_hashes[np.repeat(starts, sizes) + positions_within(sizes)]
    )
    offsets = sizes_to_offsets(sizes)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def compute_half_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, collections: int, hashes_each: int
) -> np.ndarray:
    """Return ``collections`` half-band keys per set, each combining ``hashes_each`` MinHashes."""
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    shingles_u32 = shingles.astype(np.uint32)
    # Shingle hashes are already well mixed, so each odd multiplier acts as a random permutation.
    seeds = np.arange(1, collections * hashes_each + 1, dtype=np.uint64)
    multipliers = (_mix_hash(seeds * _GOLDEN).astype(np.uint32) | 1).reshape(
        collections, hashes_each
    )

    keys = np.zeros((len(is_nonempty), collections), np.uint64)
    permuted = np.empty_like(shingles_u32)
    for half_band, half_band_multipliers in enumerate(multipliers):
        key = np.full(len(starts), half_band + 1, np.uint64)
        for multiplier in half_band_multipliers:
            np.multiply(shingles_u32, multiplier, out=permuted)
            key = _mix_hash(key * _GOLDEN + np.minimum.reduceat(permuted, starts))
        keys[is_nonempty, half_band] = key
    return keys.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks, returning the hashes and the word count per text."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
    in_word = (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word & ~np.roll(continues_word, -1)) + 1 - starts

    chunk_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = chunk_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return _mix_hash(_mix_hash(chunks) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = 8 * (positions_within(extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31
