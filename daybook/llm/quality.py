"""Text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, from_json, lit, octet_length

from daybook.llm.batches import add_columns
from daybook.llm.frames import clean_text_column
from daybook.llm.training import IsotonicCurve, fit_isotonic, sample_per_class

# Compress texts in short windows. In a long window, back-references into the text itself would
# outweigh dictionary matches and make the score depend on text length.
WINDOW_BYTES = 256

_COMPRESSION_LEVEL = 3
_DICTIONARY_TRAIN_FRACTION = 0.7
_MIN_DICTIONARY_BYTES = 32 * WINDOW_BYTES


class QualityModel(NamedTuple):
    """Per-class dictionaries and a calibration curve mapping compression savings to P(good)."""

    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: IsotonicCurve = IsotonicCurve()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    id_column: str = "doc_id",
    text: str = "text",
    per_class: int = 2500,
    bytes_per_class: int = 16_000_000,
    dictionary_bytes: int = 250_000,
) -> QualityModel:
    """Train and calibrate a quality model on documents labelled 1 (good) or 0 (bad).

    Samples at most ``per_class`` untruncated documents per class. Up to 70% of them train the
    class dictionary, capped at ``bytes_per_class`` to bound driver memory. The rest are scored to
    fit an isotonic calibration curve. If only one class is present, every text scores close to
    that label. With no labels, every text scores 0.5.
    """
    sample_df = sample_per_class(docs, labels, label, per_class, id_column, text)
    sizes = sorted(sample_df.select("draw", "label", octet_length("text")).collect())
    train_draws = []
    for class_label in (0, 1):
        class_rows = [row for row in sizes if row.label == class_label]
        remaining_bytes = bytes_per_class
        for draw, _, size in class_rows[
            : int(len(class_rows) * _DICTIONARY_TRAIN_FRACTION)
        ]:
            if size <= remaining_bytes:
                train_draws.append(draw)
                remaining_bytes -= size
    is_train = array_contains(
        from_json(lit(str(train_draws)), "array<long>"), col("draw")
    )

    class_windows = [{}, {}]
    for row in sorted(
        sample_df.filter(is_train).select("draw", "label", "text").collect()
    ):
        class_windows[row.label].update(
            dict.fromkeys(_split_windows(row.text.encode()))
        )
    # Use the same size for both dictionaries to avoid a bias towards the larger class.
    size = min(
        dictionary_bytes, *[sum(map(len, windows)) // 2 for windows in class_windows]
    )
    model = QualityModel(
        *[
            _build_dictionary(list(w), max(size, _MIN_DICTIONARY_BYTES))
            for w in class_windows
        ]
    )
    calibration_df = score_quality(sample_df.filter(~is_train), model).select(
        "saving", "label", "weight"
    )
    return model._replace(calibration=fit_isotonic(calibration_df.collect()))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``saving`` and ``score`` columns, computed over the full text without a shuffle.

    ``saving`` is the compressed size with the bad dictionary minus the size with the good one,
    summed over all windows and divided by the text length in bytes. ``score`` is the calibrated
    probability that the text is good. Null and empty texts are scored with a saving of 0. Runtime
    is linear in text length. Duplicate rows are scored independently, and empty input produces
    empty output.
    """
    dictionaries = docs.sparkSession.sparkContext.broadcast(model[:2])
    calibration = model.calibration

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        compress_bad, compress_good = (
            _build_compressor(dictionary).compress for dictionary in dictionaries.value
        )

        def compute_saving(data: bytes) -> float:
            saved_bytes = sum(
                len(compress_bad(window)) - len(compress_good(window))
                for window in _split_windows(data)
            )
            return saved_bytes / max(len(data), 1)

        for texts in batches:
            savings = np.array(
                [compute_saving(data) for data in texts.cast(pa.binary()).to_pylist()]
            )
            yield [savings, calibration.of_array(savings)]

    return add_columns(
        docs, clean_text_column(text), "saving double, score double", score_batches
    )


def _split_windows(data: bytes) -> list[bytes]:
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(0, len(data), WINDOW_BYTES)
    ]


def _build_dictionary(windows: list[bytes], max_bytes: int) -> bytes:
    """Build a dictionary of at most ``max_bytes``, skipping training if all the windows fit."""
    if sum(map(len, windows)) <= max_bytes:
        return b"".join(windows)
    return zstandard.train_dictionary(
        max_bytes, windows, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    )
