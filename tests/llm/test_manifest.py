import hashlib

import pytest
from pyspark.sql.functions import isnotnull

from tests.llm.corpus import with_clashing_columns
from tests.support import bag, collect_rows
from threadlens.llm.manifest import (
    build_manifest,
    extend_manifest,
    find_missing_documents,
    proof_digest,
    verify_documents,
)
from threadlens.llm.tasks import stored
from threadlens.llm.witnesses import IncrementalMerkleTree, Witness, compute_root

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each leaf's proof, as (left, right) sibling lists per level."""
    proofs, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            pos = leaf_index // width
            proof.append(
                (nodes[pos - pos % 2 : pos], nodes[pos + 1 : pos - pos % 2 + 2])
            )
        nodes, width = [
            sha256_hex(*nodes[pos : pos + 2]) for pos in range(0, len(nodes), 2)
        ], 2 * width
    return nodes[0], proofs


def brute_force(rows):
    """Yield each row with its leaf hash, language subroot, root and Merkle proof."""
    languages = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [build_merkle_tree([leaf_hash(row) for row in group]) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, leaf_hash(row), subroot, root, proof + subroot_proof


def proof_hash(proof):
    return sha256_hex(*(digest for left, right in proof for digest in left + right))


def assert_equals_brute_force(manifest, rows):
    expected = [
        (row[0], *digests, proof_hash(proof))
        for row, *digests, proof in brute_force(rows)
    ]
    entries = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest())
    assert bag(entries) == bag(expected)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 33])
def test_witnesses_update_on_append_and_reproduce_root(size):
    leaves = [sha256_hex(str(n)) for n in range(size)]
    tree = IncrementalMerkleTree()
    witnesses = []
    for count, leaf in enumerate(leaves, 1):
        witnesses.append(Witness())
        tree.append(bytes.fromhex(leaf), witnesses[-1])
        assert witnesses[0].path == "R" * (count.bit_length() - 1)
    root, proofs = build_merkle_tree(leaves)
    assert tree.close().hex() == root
    for leaf, witness, proof in zip(leaves, witnesses, proofs):
        assert sha256_hex(witness.siblings.hex()) == proof_hash(proof)
        assert (
            compute_root(bytes.fromhex(leaf), witness.path, witness.siblings).hex()
            == root
        )


def test_multi_level_blocks_match_single_merkle_tree(spark, as_if_large):
    sizes = {None: 37, "": 1, "é": 4, "z": 5, "Z": 16, "\U0001f9ed": 3, "～": 17}
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 101 - 50, "web", lang, n, "text") for n, lang in enumerate(languages)
    ]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), block_height=2)
    assert_equals_brute_force(manifest, rows)


def test_manifest_includes_edge_case_rows_and_detects_tampering(spark):
    rows = [
        (1, None, "en", None, None),
        (2, "", "en", 0, ""),
        (3, "a", "en", 1, "é" * 3_000_000),
    ]
    rows += [(4, "a", "fr", 1, "same")] * 2 + [(4, "a", "fr", 1, "other")]
    rows += [(None, "a", None, 1, "x"), (None, "a", None, 1, "y")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    manifest = stored(build_manifest(docs), "manifest")
    assert_equals_brute_force(manifest, rows)

    tampered = [
        (1, "", "en", None, None),
        (2, "", "de", 0, ""),
        (4, "a", "fr", 1, "Same"),
    ]
    tampered += [
        (3, "a", "en", 1, rows[2][4] + "."),
        (None, "a", None, 2, "x"),
        (9, *rows[0][1:]),
    ]
    actual = verify_documents(spark.createDataFrame(rows + tampered, SCHEMA), manifest)
    assert bag(actual.select("doc_id", "verified", isnotnull("folded_root"))) == bag(
        (row[0], row in rows, row[0] != 9) for row in rows + tampered
    )


def test_extended_manifest_matches_full_rebuild_and_reports_missing_documents(spark):
    old_rows = [(n, "a", ["en", None][n % 2], n, "text") for n in range(0, 33, 3)]
    new_rows = [
        (40, "a", "en", 1, ""),
        (4, "a", "en", 1, None),
        (None, None, "de", None, "x"),
        old_rows[1],
    ]
    new_rows += [new_rows[0]]
    old_docs, new_docs = (
        with_clashing_columns(spark.createDataFrame(r, SCHEMA))
        for r in (old_rows, new_rows)
    )
    manifest = stored(
        extend_manifest(stored(build_manifest(old_docs), "old"), new_docs), "extended"
    )
    assert_equals_brute_force(manifest, old_rows + new_rows)
    expected_missing = {
        (row[0], leaf_hash(row), new_rows.count(row)) for row in new_rows
    }
    assert bag(find_missing_documents(old_docs, manifest)) == bag(expected_missing)
    assert (
        collect_rows(
            find_missing_documents(old_docs.union(new_docs).union(new_docs), manifest)
        )
        == []
    )


def test_forged_manifest_fails_verification_against_published_root(spark):
    original = (1, "a", "en", 1, "x")
    forged = (1, "a", "en", 1, "y")
    docs = spark.createDataFrame([forged], SCHEMA)
    manifest = stored(build_manifest(docs), "manifest")
    assert verify_documents(docs, manifest, leaf_hash(forged).upper()).first().verified
    assert not verify_documents(docs, manifest, leaf_hash(original)).first().verified


def test_single_document_root_equals_leaf_hash(spark):
    row = (1, "a", "en", 1, "x")
    manifest = build_manifest(spark.createDataFrame([row], SCHEMA))
    assert collect_rows(manifest) == [(1, "en", *[leaf_hash(row)] * 3, "", b"")]


def test_empty_input_produces_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        collect_rows(verify_documents(docs, stored(build_manifest(docs), "manifest")))
        == []
    )
