"""Exact top-k search by inner product over a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A slice is a bitmap that
stores one bit of one vector dimension for all rows in a block. Scores are also accumulated as
slices, 64 rows per machine word, and the top rows are selected by scanning from the most
significant bit down. Sums gain slices as needed, so the ranking cannot overflow.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    format_string,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
)

from daybook.llm.frames import column, is_finite
from daybook.operators.skew import get_shuffle_partitions

# Vectors with a quantised component above this magnitude go into separate blocks, so that a few
# outliers do not increase the bit width for all other vectors.
_TYPICAL_MAGNITUDE = 1 << 16

# Target size of a score slice, in 64-bit words, when batching queries. Keeps the bitmaps being
# summed in the CPU cache.
_WORDS_PER_BATCH = 1024


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64.0,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    block_rows: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, excluding rows with its own id.

    Components are quantised to ``floor(scale * x)``, and the search is exact for quantised values
    of any magnitude. Returns ``query_id``, ``rank`` (1-based), the row id and ``score``. Overflow
    raises an error only if a returned score does not fit in a long. Ties are broken by ascending
    id, and a query gets fewer than ``k`` results if there are too few rows. Each row block is
    indexed once, and only its index is shuffled to the query blocks. Duplicate rows are indexed
    once.

    Rows and queries are dropped if the id or vector is null, or if the vector has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows are ranked individually,
    while queries are deduplicated by id, keeping the lexicographically smallest vector. Empty
    input produces empty output, and other columns are ignored.
    """
    if scale <= 0:
        raise ValueError("The scale must be positive")
    block_counts = {
        "row_block": max(1, math.ceil(rows.count() / block_rows)),
        "query_block": max(1, math.ceil(queries.count() / block_queries)),
    }
    candidates = (
        _filter_valid_vectors(rows, id_column, vector).groupBy("id", "values").count()
    )
    unique_queries = (
        _filter_valid_vectors(queries, id_column, vector)
        .groupBy("id")
        .agg(F.min("values").alias("values"))
    )
    id_type = dict(candidates.dtypes)["id"]
    n_partitions = get_shuffle_partitions(rows.sparkSession)

    def assign_blocks(df: DataFrame, block_column: str) -> DataFrame:
        is_outlier = exists("values", lambda x: F.abs(x) * scale > _TYPICAL_MAGNITUDE)
        block_id = pmod(F.hash("id", "values"), lit(block_counts[block_column]))
        return df.withColumns({block_column: block_id, "is_outlier": is_outlier})

    def replicate_to_blocks(df: DataFrame, block_column: str) -> DataFrame:
        return df.withColumn(
            block_column, explode(sequence(lit(0), lit(block_counts[block_column] - 1)))
        )

    def build_index(block: pa.Table) -> pa.Table:
        return _index_block(block, scale)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, scale, k)

    row_fields = f"ids array<{id_type}>, counts array<long>"
    indexes = (
        assign_blocks(candidates, "row_block")
        .groupBy("row_block", "is_outlier")
        .applyInArrow(
            build_index,
            f"row_block int, {row_fields}, lowest array<double>, slices binary",
        )
    )
    query_blocks = (
        assign_blocks(
            unique_queries.withColumn("id", col("id").cast(id_type)), "query_block"
        )
        .groupBy("query_block", "is_outlier")
        .agg(collect_list(struct("id", "values")).alias("queries"))
    )
    tile_results = (
        replicate_to_blocks(indexes, "query_block")
        .unionByName(
            replicate_to_blocks(query_blocks, "row_block"), allowMissingColumns=True
        )
        .repartition(n_partitions, *block_counts)
        .groupBy(*block_counts)
        .applyInArrow(
            search,
            f"query_id {id_type}, id {id_type}, count long, score long, over int",
        )
    )
    return _merge_top_k(tile_results, k).withColumnRenamed("id", id_column)


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(id_column), column(vector).cast("array<double>")
    ).toDF("id", "values")
    return vectors_df.filter(col("id").isNotNull() & is_finite(col("values")))


def _merge_top_k(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge per-tile results into the global top ``k`` for each query.

    ``over`` is 1 for a score above the int64 range and -1 for a score below it.
    """
    # Expand duplicate rows, capped at k copies since no query returns more than k results.
    copy_number = explode(sequence(lit(1), least("count", lit(k))))
    window = Window.partitionBy("query_id").orderBy(desc("over"), desc("score"), "id")
    ranked_df = tile_results.select("*", copy_number).withColumn(
        "rank", row_number().over(window)
    )
    error = format_string(
        "The score of row %s for query %s exceeds 64 bits", "id", "query_id"
    )
    score = when(col("over") == 0, col("score")).otherwise(raise_error(error))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "id", score.alias("score")
    )


def _index_block(block: pa.Table, scale: float) -> pa.Table:
    """Build a block's index as one row of sorted ids and ``slices`` packed by bit and dimension.

    Each dimension is stored as an offset from its minimum (``lowest``), so no sign bit is needed.
    """
    block = block.sort_by("id").combine_chunks()
    values = _to_padded_matrix(block["values"])
    quantised = _quantise(values, scale)
    unsigned = (quantised - quantised.min(axis=0)).T
    bit_positions = range(max(1, int(unsigned.max()).bit_length()))
    slices = np.stack([_to_bitmaps(unsigned >> bit & 1 == 1) for bit in bit_positions])
    return pa.table(
        {
            "row_block": block["row_block"][:1],
            "ids": pa.ListArray.from_arrays([0, len(block)], block["id"].chunk(0)),
            "counts": [block["count"].to_numpy()],
            "lowest": [values.min(axis=0)],
            "slices": [slices.tobytes()],
        }
    )


def _search_tile(tile: pa.Table, scale: float, k: int) -> pa.Table:
    """Return the top ``k`` rows for every (index, query) pair in the tile."""
    id_type = tile["ids"].type.value_type
    schema = pa.schema(
        {"query_id": id_type, "id": id_type, "count": "i8", "score": "i8", "over": "i4"}
    )
    batches = [
        pa.record_batch(columns, schema=schema)
        for index in tile.filter(tile["ids"].is_valid()).to_struct_array()
        for queries in tile["queries"].drop_null()
        for columns in _search_index(index, queries.values, scale, k)
    ]
    return pa.Table.from_batches(batches, schema) if batches else schema.empty_table()


def _search_index(
    index: pa.StructScalar, queries: pa.StructArray, scale: float, k: int
) -> Iterator[list]:
    """Yield top-k result columns per batch: query id, row id, count, score and overflow flag."""
    ids = index["ids"].values
    lower_bounds = _quantise(index["lowest"].values.to_numpy(), scale)
    n_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(index["slices"].as_py(), np.uint64).reshape(
        -1, len(lower_bounds), n_words
    )
    upper_bounds = lower_bounds.astype(object) + 2 ** len(slices) - 1
    # Negative weights use the complemented slices, which encode offsets from the upper bound.
    bitmaps = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)

    weights = _quantise(
        _to_padded_matrix(queries.field("values"), len(lower_bounds))[
            :, : len(lower_bounds)
        ],
        scale,
    )
    max_magnitude = max(
        abs(upper_bounds).max(), abs(lower_bounds.astype(object)).max(), 1
    )
    fits_int64 = (
        4 * len(lower_bounds) * max_magnitude * max(int(abs(weights).max()), 1) < 2**63
    )
    dtype = np.int64 if fits_int64 else object
    base_scores = (
        weights.astype(dtype)
        * np.where(weights < 0, upper_bounds, lower_bounds).astype(dtype)
    ).sum(axis=1)

    id_ranks = pc.rank(
        pa.concat_arrays([queries.field("id"), ids]), tiebreaker="dense"
    ).to_numpy()
    batch_size = max(1, _WORDS_PER_BATCH // n_words)
    for batch in np.split(
        np.arange(len(queries)), range(batch_size, len(queries), batch_size)
    ):
        score_slices = _weighted_sums(bitmaps, weights[batch])
        eligible = _to_bitmaps(id_ranks[batch, None] != id_ranks[len(queries) :])
        query_idx, row_idx = _select_top_k(score_slices, eligible, k)
        scores = base_scores[batch[query_idx]]
        for bit, bit_slice in enumerate(score_slices):
            scores += (
                bit_slice.view(np.uint8)[query_idx, row_idx // 8] >> row_idx % 8 & 1
            ).astype(dtype) << bit
        overflow = (scores >= 2**63).astype(np.int32) - (scores < -(2**63))
        scores = np.where(overflow == 0, scores, 0).astype(np.int64)
        id_columns = [queries.field("id").take(batch[query_idx]), ids.take(row_idx)]
        yield [*id_columns, index["counts"].values.take(row_idx), scores, overflow]


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one vector per row."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(vectors), max(lengths.max(), min_width)))
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors)
    return values


def _quantise(values: np.ndarray, scale: float) -> np.ndarray:
    """Return ``floor(scale * x)`` as int64, or as Python ints if differences could overflow."""
    if np.abs(values).max() < 2**61 / scale:
        return np.floor(values * scale).astype(np.int64)

    def quantise_scalar(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    return np.frompyfunc(quantise_scalar, 1, 1)(values)


def _to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
    packed = np.packbits(padded, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _weighted_sums(index: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute each query's score slices by shift-and-add, least significant bit first."""
    n_queries, n_dims = weights.shape
    bitmap_idx = np.arange(n_dims) + n_dims * (weights < 0)
    addends = []
    for shift in range(int(np.abs(weights).max()).bit_length()):
        is_set = np.abs(weights) >> shift & 1 == 1
        padded_with_zeros = np.sort(np.where(is_set, bitmap_idx, 2 * n_dims), axis=1)
        addends.append(padded_with_zeros[:, : is_set.sum(axis=1).max()].T)

    score_slices, carries = [], []
    zeros = np.zeros((1, n_queries, index.shape[2]), np.uint64)
    while carries or len(score_slices) < len(index) + len(addends) - 1:
        shifted = [
            index[len(score_slices) - shift].take(addend_idx, axis=0)
            for shift, addend_idx in enumerate(addends)
            if 0 <= len(score_slices) - shift < len(index) and len(addend_idx)
        ]
        bit_slice, carries = _add_bitmaps(np.concatenate(carries + shifted or [zeros]))
        score_slices.append(bit_slice)
    return score_slices


def _add_bitmaps(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the bitmaps for one bit position with full adders. Returns the sum slice and carries."""
    carries = []
    while n_adders := len(stack) // 3:
        n_remaining = len(stack) - 2 * n_adders
        a = stack[n_remaining - n_adders : n_remaining]
        b = stack[n_remaining : n_remaining + n_adders]
        c = stack[n_remaining + n_adders :]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        carries.append(carry)
        stack = stack[:n_remaining]
    if len(stack) == 2:
        return stack[0] ^ stack[1], [*carries, stack[:1] & stack[1:]]
    return stack[0].copy(), carries


def _select_top_k(
    score_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` rows.

    Scans from the most significant bit down, selecting rows, eliminating them or keeping them as
    candidates. The final candidates have equal scores and fill the remaining slots in row order.
    """

    def popcount(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)

    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit_slice in reversed(score_slices):
        tentative = selected | (candidates & bit_slice)
        within_k = popcount(tentative) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bit_slice, bit_slice)
    tied = _to_flags(candidates)
    return np.nonzero(
        _to_flags(selected) | tied & (tied.cumsum(axis=1) <= k - popcount(selected))
    )
