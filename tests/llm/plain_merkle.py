"""Pure-Python reference implementation of a Merkle tree."""

import hashlib
import itertools

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row, fields):
    values = [row[name] for name in fields]
    return digest(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def build_tree(nodes, arity):
    """Return the root hash and each leaf's proof path of (child index, siblings) pairs."""
    positions = list(range(len(nodes)))
    paths = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, path in enumerate(paths):
            positions[leaf_index], child_index = divmod(positions[leaf_index], arity)
            group = groups[positions[leaf_index]]
            path.append((child_index, group[:child_index] + group[child_index + 1 :]))
        nodes = [digest(*group) for group in groups]
    return nodes[0], paths


def build_proofs(rows, fields, arity):
    """Return each row with its leaf hash, per-source subtree root, root and inclusion proof."""

    def source_key(row):
        return row["source"] is not None, (row["source"] or "").encode()

    def sort_key(row):
        return (
            source_key(row),
            row["doc_id"] is None,
            row["doc_id"] or 0,
            hash_leaf(row, fields),
        )

    groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), source_key)
    ]
    subtrees = [
        build_tree([hash_leaf(row, fields) for row in group], arity) for group in groups
    ]
    root, upper_paths = build_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, hash_leaf(row, fields), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths)
        for row, path in zip(group, paths)
    ]


def compute_root_from_proof(node, proof):
    for child_index, siblings in proof:
        node = digest(*siblings[:child_index], node, *siblings[child_index:])
    return node
