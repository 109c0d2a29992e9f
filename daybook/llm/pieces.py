"""Split texts into pieces at safe token boundaries and tokenize each distinct piece once."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from daybook.llm.batches import as_binary, flat_bytes

TOKENIZER_BATCH_BYTES = 4 << 20

_ASCII_SPACE = b" \t\n\v\f\r"

# Candidate sets of delimiters to split before, from the finest splitting to no splitting.
_DELIMITER_SETS = (_ASCII_SPACE + b".,;:!?", _ASCII_SPACE, b" ", b"")

# Sample text used to detect whether a tokenizer produces tokens that cross these split points.
_PROBE_TEXT = (
    "It's 12,345.67 now,  isn't it?\n\nYes; e.g. a.b:c!\r\n\tCafé \u00a0 naïve\u3000 \n"
    " x  \v\f世界\n世界 ... see www.example.com, (ΟΔΟΣ).\n 's "
)

# Non-ASCII whitespace, with each character's two or three UTF-8 bytes as a big-endian integer.
_UNICODE_SPACE = [
    int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()
]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, by default ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return str(Path(directory, name))


def find_safe_delimiters(
    encode: Callable[[str], list[int]], added_tokens: list[str]
) -> bytes:
    """Return the finest delimiter set that leaves the token ids of a probe text unchanged."""
    probe = _PROBE_TEXT + "".join(
        f"a {token} b{token}.\n{token}\nc" for token in added_tokens
    )

    def preserves_token_ids(delimiters: bytes) -> bool:
        batches = split_texts(pa.array([probe]), delimiters, TOKENIZER_BATCH_BYTES)
        pieces = [piece for batch, _ in batches for piece in batch.to_pylist()]
        return [token for piece in pieces for token in encode(piece)] == encode(probe)

    return next(filter(preserves_token_ids, _DELIMITER_SETS))


def split_texts(
    texts: pa.Array, delimiters: bytes, batch_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts into pieces and yield them in batches of about ``batch_bytes``.

    Each batch comes with offsets that give each text's range of pieces. A long text spans several
    batches; a substring with no safe split point remains a single piece.
    """
    data, offsets = flat_bytes(texts)
    last_split = 0
    for start in range(1, len(data) + 1, batch_bytes):
        stop = min(start + batch_bytes, len(data) + 1)
        is_split = np.zeros(stop - start, bool)
        is_split[_find_split_points(data, start, stop, delimiters) - start] = True
        is_split[offsets[(offsets >= start) & (offsets < stop)] - start] = True
        split_points = np.flatnonzero(is_split) + start
        if len(split_points):
            pieces = as_binary(data, np.append(last_split, split_points)).view(
                pa.large_string()
            )
            yield pieces, np.searchsorted(split_points, offsets, "right")
            last_split = split_points[-1]


def _find_split_points(
    data: np.ndarray, start: int, stop: int, delimiters: bytes
) -> np.ndarray:
    """Return positions of whitespace after non-whitespace and punctuation after an ASCII letter."""
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(delimiters)] = True
    positions = np.flatnonzero(is_delimiter[data[start:stop]]) + start
    prev_byte = data[positions - 1]
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    after_space = prev_byte <= ord(" ")
    multibyte = np.flatnonzero(prev_byte >= 0x80)
    last_bytes = sum(
        data[np.maximum(positions[multibyte] - lag, 0)].astype(np.int32)
        << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    after_space[multibyte] = np.isin(last_bytes, _UNICODE_SPACE) | np.isin(
        last_bytes & 0xFFFF, _UNICODE_SPACE
    )
    return positions[np.where(data[positions] <= ord(" "), ~after_space, after_letter)]


class PieceCache:
    """A memory-bounded, per-task cache of a function's result for each distinct piece.

    When full, it evicts the newest half of its entries, since frequent pieces tend to appear early.
    """

    _PIECES_PER_CALL = 1 << 14

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_string())
        self._results = compute([])

    def __call__(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece, computing only the cache misses."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        new_results = [
            self._compute(
                encoded.dictionary.slice(start, self._PIECES_PER_CALL).to_pylist()
            )
            for start in range(n_cached, len(encoded.dictionary), self._PIECES_PER_CALL)
        ]
        self._pieces, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, *new_results]
        )
        results = self._results.take(encoded.indices[n_cached:])
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._pieces) // 2
            self._pieces, self._results = self._pieces[:half], self._results[:half]
        return results
