"""Word shingling, MinHash signatures, and the sorted prefix tries of an LSH forest (Bawa et al. 2005)."""

from dataclasses import dataclass

import numpy as np

from fundflow.llm.batches import sizes_to_offsets, concat_ranges
from fundflow.llm.words import WHITE_SPACE, mix64, split_words

DIGIT_BYTES = 2
# Digits are big-endian so that sorting labels bytewise gives trie order.
_DIGIT = np.dtype(">u2")
_SHARED_SHINGLES_PER_PRODUCT = 2048


def shingle(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles of ``size`` words, and each text's offsets into them.

    Words are split on whitespace, with ASCII letters lowercased. A shorter or empty text yields a single shingle.
    """
    words = split_words(texts, WHITE_SPACE)
    padded_offsets = sizes_to_offsets(np.maximum(words.sizes(), size))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.sizes())] = words.hashes()[
        words.codes
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.diff(padded_offsets) - size + 1
    return hashes[concat_ranges(padded_offsets[:-1], counts)], sizes_to_offsets(counts)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that labels each text with ``depth`` MinHash digits per tree. Similar texts share long prefixes."""

    trees: int = 48
    depth: int = 8
    seed: int = 0

    def label(self, shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Return each text's MinHash signature: its per-tree labels, concatenated."""
        factors = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), offsets[:-1])
            for factor in factors
        ]
        digits = mix64(np.stack(minhashes, axis=1).astype(np.uint64)).astype(_DIGIT)
        return [row.tobytes() for row in digits]

    def recall(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that two texts with this similarity share a ``prefix_len`` prefix in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.trees

    def shortest_prefix(self, threshold: float, recall: float) -> int:
        """Return the shortest prefix length that must be searched to reach ``recall`` at the similarity threshold."""
        for prefix_len in range(self.depth, 0, -1):
            if self.recall(threshold, prefix_len) >= recall:
                return prefix_len
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {recall} at a similarity of {threshold}"
        )

    def match(
        self,
        signatures: list[bytes],
        pair_mask: np.ndarray,
        threshold: float,
        recall: float,
    ) -> np.ndarray:
        """Filter ``pair_mask``, a square boolean matrix, to the pairs that collide in at least one tree.

        All tries are traversed bottom-up in lockstep. A text is skipped once all of its pairs have matched. For the
        remaining texts, the prefix is shortened until the target recall is reached.
        """
        buffer = b"".join(signatures)
        order = np.argsort(
            np.frombuffer(buffer, f"S{self.depth * DIGIT_BYTES}").reshape(
                -1, self.trees
            ),
            axis=0,
        )
        tree_ids = np.arange(self.trees)
        leaves = np.frombuffer(buffer, _DIGIT).reshape(-1, self.trees, self.depth)[
            order, tree_ids
        ]
        common_prefix_lens = np.logical_and.accumulate(
            leaves[1:] == leaves[:-1], axis=2
        ).sum(axis=2)

        unmatched = pair_mask.copy()
        node_ids = np.zeros((self.trees, len(signatures)), np.int32)
        for prefix_len in range(
            self.depth, self.shortest_prefix(threshold, recall) - 1, -1
        ):
            rows = np.flatnonzero(unmatched.any(axis=1))
            columns = np.flatnonzero(unmatched.any(axis=0))
            if not len(rows):
                break
            # In a sorted trie, a node is a contiguous run of leaves with the same prefix.
            node_ids[tree_ids, order[1:]] = np.cumsum(
                common_prefix_lens < prefix_len, axis=0
            )
            no_collision = unmatched[np.ix_(rows, columns)]
            for row_nodes, column_nodes in zip(node_ids[:, rows], node_ids[:, columns]):
                no_collision &= row_nodes[:, None] != column_nodes
            unmatched[np.ix_(rows, columns)] = no_collision
        return pair_mask & ~unmatched


def count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between shingle sets. The diagonal is not meaningful."""
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    doc_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    shingles = shingles[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    doc_indices = doc_indices[is_shared]
    shingle_ids = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(
        0, shingle_ids.max(initial=-1) + 1, _SHARED_SHINGLES_PER_PRODUCT
    ):
        chunk = slice(
            *np.searchsorted(shingle_ids, [start, start + _SHARED_SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sizes), shingle_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[doc_indices[chunk], shingle_ids[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
