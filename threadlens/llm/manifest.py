"""A Merkle manifest of a corpus: a single root hash and an inclusion proof for each document.

Each language has a tree over its documents, and a top-level tree combines those subroots. A task
appends one aligned block of leaves to an :class:`~threadlens.llm.witnesses.IncrementalMerkleTree`.
Block roots are combined recursively, again in blocks, and each block root's witness is appended to
the witnesses of its leaves. No task processes more than one block, and no text is shuffled.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    min_by,
    octet_length,
    sha2,
    shiftright,
    substring,
    unhex,
)

from threadlens.llm.tasks import map_batches, map_groups, prepare_workers, stored
from threadlens.llm.witnesses import IncrementalMerkleTree, Witness, compute_root
from threadlens.operators.joins import lookup
from threadlens.operators.ranking import number_rows

# The columns covered by a leaf digest, in hashing order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_KEYS = ["tree", "block"]
_WITNESS_ARROW_TYPES = {
    "path": pa.string(),
    "siblings": pa.binary(),
    "top": pa.binary(),
}
_WITNESS_SCHEMA = "path string, siblings binary, top binary"


def build_manifest(docs: DataFrame, block_height: int = 14) -> DataFrame:
    """Build a manifest with one entry and inclusion proof per input row.

    Returns ``doc_id``, ``lang``, the hexadecimal digests ``leaf``, ``subroot`` and ``root``, and
    the witness from the leaf through the subroot to the root: ``path`` and ``siblings``.

    Languages are sorted bytewise and documents by id, both nulls first, with ties broken by leaf
    digest. Duplicate rows each get a leaf. Null and empty values hash differently. Each task
    handles ``2 ** block_height`` leaves; this setting does not affect the result.
    """
    return _build_manifest_from_leaves(_build_leaves(docs), block_height)


def extend_manifest(
    manifest: DataFrame, docs: DataFrame, block_height: int = 14
) -> DataFrame:
    """Add documents to a manifest without rereading the original corpus.

    Equivalent to :func:`build_manifest` on the union of all rows, regardless of how the new ids
    sort. A row already in the manifest gets a second entry, and empty input leaves it unchanged.
    """
    existing_leaves = manifest.selectExpr(
        "lang AS tree", "doc_id", "unhex(leaf) AS digest"
    )
    return _build_manifest_from_leaves(
        existing_leaves.union(_build_leaves(docs)), block_height
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str | None = None
) -> DataFrame:
    """Verify each document against a manifest, which should be a materialized table.

    Returns one row per input row: its manifest columns, the ``folded_root`` recomputed from the
    row's current content and the entry's witness, and ``verified``, whether that matches the root.
    If entries share an id (including null), the one matching the row's leaf is used, falling back
    to the smallest leaf. A row whose id is not in the manifest has a null entry and is unverified.

    An attacker who can modify a document may also be able to rebuild the manifest. Pass the
    published ``root`` to verify against it instead of the root stored in each entry.
    """
    doc_leaves = docs.select(
        col("doc_id").cast("long"), _to_hex(leaf_digest()).alias("presented")
    )
    doc_leaves = stored(doc_leaves, "presented")
    # Paths are unique per leaf, so select an entry by path and join its other columns afterwards.
    known_leaves = manifest.groupBy("doc_id", "leaf").agg(
        F.min("path").alias("own_path")
    )
    known_leaves = stored(known_leaves, "known-leaves")
    fallback_paths = known_leaves.groupBy("doc_id").agg(
        min_by("own_path", "leaf").alias("least_path")
    )
    matched = lookup(
        doc_leaves, known_leaves.drop("doc_id"), {"presented": "leaf"}, "left"
    )
    resolved = lookup(
        matched,
        fallback_paths,
        ["doc_id"],
        "left",
        match_nulls=True,
        sample_from=doc_leaves,
    )
    resolved = resolved.selectExpr(
        "doc_id", "presented", "coalesce(own_path, least_path) AS path"
    )
    entries = lookup(
        stored(resolved, "chosen-entries"), manifest.drop("doc_id"), ["path"], "left"
    )
    recomputed = map_batches(
        entries, _fold_batch, f"{_nullable_ddl(entries)}, folded_root string"
    )
    expected_root = col("root") if root is None else lit(root.lower())
    verified = coalesce(col("folded_root") == expected_root, lit(False))
    return recomputed.select(
        *manifest.columns, "folded_root", verified.alias("verified")
    )


def find_missing_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find entries with no unchanged row left in ``docs``, which inclusion proofs cannot detect.

    Returns ``doc_id``, ``leaf`` and ``lost``, the number of missing copies. Null ids are included.
    """
    expected = manifest.selectExpr("doc_id", "unhex(leaf) AS digest", "1 AS lost")
    actual = _build_leaves(docs).selectExpr("doc_id", "digest", "-1")
    count_diffs = (
        expected.union(actual)
        .groupBy("doc_id", "digest")
        .agg(F.sum("lost").alias("lost"))
    )
    return count_diffs.filter("lost > 0").select(
        "doc_id", _to_hex(col("digest")).alias("leaf"), "lost"
    )


def leaf_digest() -> Column:
    """Hash a document, encoding each column as ``<byte count>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in LEAF_COLUMNS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return unhex(
        sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)
    )


def proof_digest() -> Column:
    """Return a fingerprint of an entry's witness: the SHA-256 of its hex-encoded siblings."""
    return sha2(_to_hex(col("siblings")), 256)


def _build_leaves(docs: DataFrame) -> DataFrame:
    tree = col("lang").cast("string").alias("tree")
    return docs.select(tree, col("doc_id").cast("long"), leaf_digest().alias("digest"))


def _build_manifest_from_leaves(leaves: DataFrame, block_height: int) -> DataFrame:
    if block_height < 1:
        raise ValueError("a block must hold at least two leaves")
    numbered = number_rows(stored(leaves, "leaves"), ["tree", "doc_id", "digest"])
    tree_offsets = stored(
        numbered.groupBy("tree").agg(F.min("position").alias("first")), "trees"
    )
    with_offsets = lookup(numbered, tree_offsets, ["tree"], match_nulls=True)
    indexed = with_offsets.selectExpr(*leaves.columns, "position - first AS index")
    language_trees = _MerkleForest(indexed, block_height)

    subroots = number_rows(
        language_trees.roots.selectExpr("tree AS lang", "digest"), ["lang"]
    )
    corpus_tree = _MerkleForest(
        subroots.selectExpr("'' AS tree", "lang", "digest", "position - 1 AS index"),
        block_height,
    )
    empty_suffix = corpus_tree.roots.selectExpr(
        "tree", "'' AS path", "X'' AS siblings", "digest AS top"
    )
    subroot_witnesses = corpus_tree.witnesses(empty_suffix).selectExpr(
        "lang AS tree", "path", "siblings", "concat(digest, top) AS top"
    )
    return language_trees.witnesses(subroot_witnesses).select(
        "doc_id",
        col("tree").alias("lang"),
        _to_hex(col("digest")).alias("leaf"),
        _to_hex(substring("top", 1, 32)).alias("subroot"),
        _to_hex(substring("top", 33, 32)).alias("root"),
        "path",
        "siblings",
    )


class _MerkleForest:
    """Merkle trees built from nodes with a ``tree`` key, a zero-based ``index`` and a ``digest``."""

    def __init__(self, nodes: DataFrame, height: int):
        self._nodes = stored(nodes, "nodes").withColumn(
            "block", shiftright("index", height)
        )
        self._height = height
        # A block may turn out to be its tree's only one, so compute full-height and standalone roots.
        schema = "tree string, index long, digest binary, if_alone binary"
        block_roots = map_groups(
            self._nodes.select(*_BLOCK_KEYS, "index", "digest"),
            _BLOCK_KEYS,
            partial(_compute_roots, height),
            schema,
        )
        block_roots = stored(block_roots, "block-roots")
        multi_block_trees = block_roots.filter("index = 1").select("tree")
        self._small = lookup(
            block_roots, multi_block_trees, ["tree"], "anti", match_nulls=True
        )
        self.roots = self._small.selectExpr("tree", "if_alone AS digest")
        self._above = None
        if not multi_block_trees.isEmpty():
            next_level_nodes = lookup(
                block_roots, multi_block_trees, ["tree"], "semi", match_nulls=True
            )
            self._above = _MerkleForest(next_level_nodes.drop("if_alone"), height)
            self.roots = self.roots.union(self._above.roots)

    def witnesses(self, suffixes: DataFrame) -> DataFrame:
        """Return the nodes with their witnesses, each extended by the suffix for its ``tree``.

        ``suffixes`` has the ``path`` and ``siblings`` to append, and ``top``, digests to propagate.
        """
        single_block = lookup(
            suffixes, self._small.select("tree"), ["tree"], "semi", match_nulls=True
        )
        block_suffixes = single_block.selectExpr("*", "0L AS block", "true AS is_alone")
        if self._above:
            parent_witnesses = self._above.witnesses(suffixes).withColumnRenamed(
                "index", "block"
            )
            block_suffixes = block_suffixes.union(
                parent_witnesses.select(*suffixes.columns, "block", lit(False))
            )
        prepare_workers(suffixes.sparkSession)
        cogrouped = self._nodes.groupBy(_BLOCK_KEYS).cogroup(
            stored(block_suffixes, "onwards").groupBy(_BLOCK_KEYS)
        )
        schema = f"{_nullable_ddl(self._nodes.drop('block'))}, {_WITNESS_SCHEMA}"
        height = self._height
        return cogrouped.applyInArrow(
            lambda nodes, suffix: _compute_witnesses(height, nodes, suffix), schema
        )


def _compute_roots(height: int, nodes: pa.Table) -> pa.Table:
    tree = IncrementalMerkleTree()
    for digest in nodes.sort_by("index")["digest"].to_pylist():
        tree.append(digest)
    standalone_root = tree.close()
    tree.append(standalone_root)
    full_height_root = tree.close(height - (len(nodes) - 1).bit_length())
    block_key = {"tree": nodes["tree"][:1], "index": nodes["block"][:1]}
    return pa.table(
        block_key | {"digest": [full_height_root], "if_alone": [standalone_root]}
    )


def _compute_witnesses(height: int, nodes: pa.Table, suffixes: pa.Table) -> pa.Table:
    nodes, (suffix,) = (
        nodes.sort_by("index").drop_columns("block"),
        suffixes.to_pylist(),
    )
    tree = IncrementalMerkleTree()
    witnesses = [Witness() for _ in range(len(nodes))]
    for digest, witness in zip(nodes["digest"].to_pylist(), witnesses):
        tree.append(digest, witness)
    tree.close(0 if suffix["is_alone"] else height)
    witness_columns = {
        "path": [witness.path + suffix["path"] for witness in witnesses],
        "siblings": [
            bytes(witness.siblings + suffix["siblings"]) for witness in witnesses
        ],
        "top": [suffix["top"]] * len(nodes),
    }
    for name, arrow_type in _WITNESS_ARROW_TYPES.items():
        nodes = nodes.append_column(name, pa.array(witness_columns[name], arrow_type))
    return nodes


def _fold_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    proofs = zip(
        *(batch[name].to_pylist() for name in ("presented", "path", "siblings"))
    )
    roots = [
        (
            None
            if path is None
            else compute_root(bytes.fromhex(leaf), path, siblings).hex()
        )
        for leaf, path, siblings in proofs
    ]
    return batch.append_column("folded_root", pa.array(roots, pa.string()))


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
