"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, a shingle set has a label of eight MinHash digits, and the tree is represented by sorting those labels.
A set's candidates are its neighbours by longest common prefix. The required prefix length adapts to local density:
short where sets are sparse, and as long as the cluster's shared prefix where boilerplate or duplicates make them
dense. The sorted labels are range-partitioned, so even a very large cluster is spread across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.graph import compute_local_components
from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData

MAX_TREE_DEPTH = 8
# Reject a candidate if its sketch mismatches exceed the mean at the threshold by this many standard deviations.
SKETCH_DEVIATIONS = 5
SHINGLE_BATCH_SIZE = 512
# Each partition boundary separates neighbours at one position in one tree. Large partitions make this negligible.
MIN_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. A prefix bucket is dense if a set shares it with at least ``neighbours`` others.

    With the defaults, the probability that two sets share no bucket in any tree is 3e-5 at similarity 0.8 and
    5e-10 at 0.9. Lower thresholds need more trees or a smaller depth.
    """

    trees: int = 20
    least_depth: int = 4
    neighbours: int = 48
    seed: int = 0

    def permutations(self) -> np.ndarray:
        """Return one odd hash multiplier for each digit of each tree."""
        return np.random.default_rng(self.seed).integers(
            0, 2**32, self.trees * MAX_TREE_DEPTH, np.uint32
        ) | np.uint32(1)

    def link(self, batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
        """Link the candidates in a batch of sorted leaves to the roots of their connected components."""
        ids, trees, labels = (
            batch[name].to_numpy() for name in ("doc_id", "tree", "label")
        )
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
        digits = labels.astype(">i8").view(np.uint8).reshape(-1, MAX_TREE_DEPTH)
        next_prefix_len = (
            (digits[1:] == digits[:-1]).cumprod(axis=1).sum(axis=1).astype(np.int64)
        )
        next_prefix_len = np.append(next_prefix_len * (trees[1:] == trees[:-1]), 0)
        dense_depth = self._crowd_depth(next_prefix_len)
        required_depth = np.maximum(dense_depth, self.least_depth)

        edges = []
        left = np.arange(len(ids))
        prefix_len = np.full(len(ids), MAX_TREE_DEPTH)
        for distance in range(1, self.neighbours + 1):
            prefix_len = np.minimum(prefix_len, next_prefix_len[left + distance - 1])
            left = left[prefix_len >= self.least_depth]
            prefix_len = prefix_len[prefix_len >= self.least_depth]
            right = left + distance
            same_bucket = prefix_len >= np.minimum(
                required_depth[left], required_depth[right]
            )
            # A bucket that is still dense at maximum depth stays connected, to be compared exactly later.
            unsplittable = (prefix_len == MAX_TREE_DEPTH) & (
                dense_depth[left] == MAX_TREE_DEPTH
            )
            is_candidate = unsplittable | (
                same_bucket
                & _passes_sketch_filter(sketches[left], sketches[right], threshold)
            )
            edges.append(np.stack([left[is_candidate], right[is_candidate]]))
        nodes, roots = compute_local_components(*np.concatenate(edges, axis=1))
        return pa.record_batch(
            [ids[nodes], ids[roots], dense_depth[nodes]],
            names=["doc_id", "root", "depth"],
        )

    def _crowd_depth(self, next_prefix_len: np.ndarray) -> np.ndarray:
        """Return, for each leaf, the length of the longest prefix it shares with ``neighbours`` other leaves."""
        padded = np.pad(next_prefix_len, (self.neighbours, self.neighbours - 1))
        window_minima = sliding_window_view(padded, self.neighbours).min(axis=1)
        return sliding_window_view(window_minima, self.neighbours + 1).max(axis=1)


def find_candidate_edges(
    signatures: StagedData, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return ``doc_id`` to ``root`` edges connecting all candidates among rows of ``doc_id``, ``labels``, ``sketch``.

    Each tree emits about one edge per set rather than all pairs. ``depth`` is the prefix length of the deepest dense
    bucket containing the set in that tree.
    """
    leaves_df = signatures.rows.select(
        "doc_id", "sketch", F.posexplode("labels").alias("tree", "label")
    )
    num_partitions = min(
        get_shuffle_partitions(leaves_df.sparkSession),
        signatures.count * forest.trees // MIN_ROWS_PER_TASK + 1,
    )
    sort_keys = ["tree", "label", F.xxhash64("tree", "doc_id")]

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            extended_batch = pa.concat_batches([*overlap, batch])
            yield forest.link(extended_batch, threshold)
            overlap = [extended_batch[-forest.neighbours :]]

    sorted_df = leaves_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(link_partition, "doc_id long, root long, depth long")


def compute_minhash_signature(
    shingles: np.ndarray, permutations: np.ndarray
) -> tuple[np.ndarray, bytes]:
    """Return a shingle set's label in each tree, and a sketch holding two bits of each MinHash value."""
    values = shingles.astype(np.uint32) | np.uint32(1)
    minima = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (permutations[:, None] * values[start : start + SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=minima,
        )
    rehashed = minima * np.uint32(0x9E3779B1)
    labels = (rehashed >> 24).astype(np.uint8).view(">i8").astype(np.int64)
    return (
        labels,
        np.packbits(
            rehashed[:, None] & np.array([1 << 23, 1 << 22], np.uint32) != 0
        ).tobytes(),
    )


def _passes_sketch_filter(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    n_hashes = 4 * left.shape[1]
    p_mismatch = 0.75 * (1 - threshold)
    diff_bits = left ^ right
    mismatches = np.bitwise_count((diff_bits | diff_bits >> 1) & 0b01010101).sum(axis=1)
    return mismatches <= n_hashes * p_mismatch + SKETCH_DEVIATIONS * math.sqrt(
        n_hashes * p_mismatch * (1 - p_mismatch)
    )
