"""An append-only Merkle tree that builds each leaf's witness (inclusion proof) incrementally.

A node is the SHA-256 of its children's lowercase hexadecimal digests, and the last node of a level
is hashed alone if it has no sibling. A *witness* is the audit path from a node to the root. Its
``path`` has one character per level giving the sibling's side, and its ``siblings`` are the
concatenated sibling digests, 32 bytes each.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from typing import NamedTuple

LEFT, RIGHT, ALONE = "L", "R", "-"
DIGEST_BYTES = 32


@dataclass(slots=True)
class Witness:
    """A node's inclusion proof, which may be incomplete until the tree is closed."""

    path: str = ""
    siblings: bytearray = field(default_factory=bytearray)


class _PendingSubtree(NamedTuple):
    """A subtree that has no sibling yet, with the partial witnesses of its leaves."""

    height: int
    digest: bytes
    witnesses: list[Witness]

    def meet(self, side: str, sibling: bytes) -> None:
        for witness in self.witnesses:
            witness.path += side
            witness.siblings += sibling


class IncrementalMerkleTree:
    """A Merkle tree that retains only pending subtrees, one per set bit of the leaf count."""

    def __init__(self) -> None:
        self._open: list[_PendingSubtree] = []

    def append(self, digest: bytes, witness: Witness | None = None) -> None:
        """Append a leaf. Its ``witness``, if given, is extended as each sibling is completed."""
        self._add(_PendingSubtree(0, digest, [] if witness is None else [witness]))

    def close(self, min_height: int = 0) -> bytes:
        """Finalize all witnesses and return the root, padding the tree up to ``min_height``."""
        while len(self._open) > 1 or self._open[-1].height < min_height:
            last = self._open.pop()
            last.meet(ALONE, b"")
            self._add(
                _PendingSubtree(
                    last.height + 1, hash_children(last.digest), last.witnesses
                )
            )
        return self._open.pop().digest

    def _add(self, right: _PendingSubtree) -> None:
        while self._open and self._open[-1].height == right.height:
            left = self._open.pop()
            left.meet(RIGHT, right.digest)
            right.meet(LEFT, left.digest)
            digest = hash_children(left.digest + right.digest)
            right = _PendingSubtree(
                left.height + 1, digest, left.witnesses + right.witnesses
            )
        self._open.append(right)


def hash_children(children: bytes) -> bytes:
    """Return the parent digest of one child digest or two concatenated child digests."""
    return sha256(children.hex().encode()).digest()


def compute_root(digest: bytes, path: str, siblings: bytes) -> bytes:
    """Compute the Merkle root from a leaf digest and its witness."""
    for side, sibling in _iter_witness_steps(path, siblings):
        digest = hash_children(sibling + digest if side == LEFT else digest + sibling)
    return digest


def _iter_witness_steps(path: str, siblings: bytes) -> Iterator[tuple[str, bytes]]:
    end = 0
    for side in path:
        start = end
        end = end + DIGEST_BYTES * (side != ALONE)
        yield side, siblings[start:end]
