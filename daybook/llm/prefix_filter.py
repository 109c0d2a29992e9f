"""An exact prefix filter that rules out dissimilar shingle sets using their rarest shingles.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Under a global shingle ordering, two sets with enough overlap must share a shingle in their
prefixes. Sorting rare shingles first keeps widely quoted passages out of those prefixes.

Sets are processed in blocks. Shingle counts are pre-aggregated to one entry per block, and linked
sets are merged with union-find within a block before being linked across blocks. Counts are
shuffled as arrays, one per block and hash partition, instead of as one row per shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from daybook.llm.batches import flat_bytes, positions_within
from daybook.llm.unions import union_pairs
from daybook.operators.joins import salted_join
from daybook.operators.linking import connected_components
from daybook.sources.workspace import Stage

# Approximate number of shingles whose counts are aggregated by one task.
PART_SHINGLES = 1_000_000

_COUNTS_SCHEMA = "owner long, shingles array<long>, counts array<long>"


def partition_by_prefix(
    shingle_sets: DataFrame, threshold_pct: int, stage: Stage
) -> DataFrame:
    """Partition materialized ``block``, ``tag``, packed ``shingles`` rows into cells in linear work.

    Two sets with a Jaccard similarity of at least ``threshold_pct`` percent always share a
    ``cell``, even across blocks. A tag missing from the result is its own cell id.
    """
    [n_bytes] = shingle_sets.agg(F.sum(octet_length("shingles"))).first()
    n_partitions = (n_bytes or 0) // (8 * PART_SHINGLES) + 1

    def count_block_shingles(block: pa.Table) -> pa.Table:
        return _count_shingles(block, n_partitions)

    def link_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _link_prefixes(block, shared_counts, threshold_pct)

    block_counts = shingle_sets.groupBy("block").applyInArrow(
        count_block_shingles, f"part long, {_COUNTS_SCHEMA}"
    )
    global_counts = block_counts.groupBy("part").applyInArrow(
        _sum_shared_counts, _COUNTS_SCHEMA
    )
    links = stage(
        shingle_sets.groupBy("block")
        .cogroup(global_counts.groupBy("owner"))
        .applyInArrow(
            link_block, "node long, target long, shingle long, is_early boolean"
        )
    )
    hubs = (
        links.filter("is_early").groupBy("shingle").agg(F.min("node").alias("target"))
    )
    prefixes = links.dropna(subset="shingle").select("node", "shingle")
    cross_block_edges = salted_join(
        prefixes, hubs, ["shingle"], "inner", left_id="node"
    ).drop("shingle")
    local_edges = links.dropna(subset="target").select("node", "target")
    return connected_components(local_edges.union(cross_block_edges)).toDF(
        "tag", "cell"
    )


def _count_shingles(block: pa.Table, n_partitions: int) -> pa.Table:
    """Return a block's distinct shingles and their counts, grouped by hash partition."""
    data, _ = flat_bytes(block["shingles"].combine_chunks())
    shingles, counts = np.unique(data.view("i8"), return_counts=True)
    keys = {
        "part": shingles % n_partitions,
        "owner": np.full(len(shingles), block["block"][0].as_py()),
    }
    return _group_into_lists(keys, shingles, counts)


def _sum_shared_counts(part: pa.Table) -> pa.Table:
    """Return, for each block, the global counts of the shingles it shares with other blocks."""
    shingles, counts = _flatten_lists(part)
    block_ids = part["owner"].to_numpy()[pc.list_parent_indices(part["shingles"])]
    _, codes, n_blocks = np.unique(shingles, return_inverse=True, return_counts=True)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = n_blocks[codes] > 1
    return _group_into_lists(
        {"owner": block_ids[is_shared]}, shingles[is_shared], totals[is_shared]
    )


def _group_into_lists(
    keys: dict[str, np.ndarray], shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    flat = pa.table({**keys, "shingles": shingles, "counts": counts})
    groups = flat.group_by(list(keys), use_threads=False)
    lists = groups.aggregate([("shingles", "list"), ("counts", "list")])
    return lists.rename_columns(flat.column_names)


def _flatten_lists(table: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in ("shingles", "counts")]


def _link_prefixes(
    block: pa.Table, shared_counts: pa.Table, threshold_pct: int
) -> pa.Table:
    """Return a block's local edges and each component's prefix shingles shared with other blocks.

    ``shared_counts`` holds the global counts of the block's shingles that occur in other blocks.
    """
    data, byte_offsets = flat_bytes(block["shingles"].combine_chunks())
    shingles, codes, totals = np.unique(
        data.view("i8"), return_inverse=True, return_counts=True
    )
    shared_shingles, counts = _flatten_lists(shared_counts)
    shared_codes = np.searchsorted(shingles, shared_shingles)
    totals[shared_codes] = counts

    sizes = np.diff(byte_offsets) // 8
    row_indices = np.repeat(np.arange(len(block)), sizes)
    codes = codes[np.lexsort([codes, totals[codes], row_indices])]
    # A pair's first common shingle precedes the rest of their overlap, so enough shingles must
    # remain in both sets from that position on. The bound is stricter for the smaller set.
    remaining = sizes[row_indices] - positions_within(sizes)
    set_size = sizes[row_indices]
    in_prefix = (100 * remaining >= threshold_pct * set_size) & (totals[codes] > 1)
    in_index_prefix = (
        (100 + threshold_pct) * remaining >= 2 * threshold_pct * set_size
    )[in_prefix]
    row_indices = row_indices[in_prefix]
    codes = codes[in_prefix]

    hubs = np.full(len(shingles), -1)
    roots = np.arange(len(block))
    hubs[codes[in_index_prefix]] = row_indices[in_index_prefix]
    has_hub = hubs[codes] >= 0
    tags = block["tag"].to_numpy()
    union_pairs(roots, row_indices[has_hub], hubs[codes[has_hub]])
    local_edges = pa.table({"node": tags, "target": tags[roots]}).filter(
        tags != tags[roots]
    )

    pairs = (codes * len(block) + roots[row_indices])[np.isin(codes, shared_codes)]
    pair_codes, pair_roots = np.divmod(np.unique(pairs), len(block))
    shared_prefixes = pa.table(
        {
            "node": tags[pair_roots],
            "shingle": shingles[pair_codes],
            "is_early": hubs[pair_codes] >= 0,
        }
    )
    return pa.concat_tables([local_edges, shared_prefixes], promote_options="default")
