"""Word shingle sets and their exact Jaccard similarity."""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash

MATMUL_BLOCK_COLUMNS = 2048

# Split text in chunks, since a list of all its words would take ten times the memory. Chunks never end mid-word.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingles of ``words`` words have a Jaccard similarity of at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with fewer than ``words`` words yields one shingle, and a text without words yields none. Words are
        split on ASCII whitespace, and only A to Z are lowercased.
        """
        words = chain.from_iterable(
            chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        if not len(word_hashes):
            return word_hashes
        width = min(self.words, len(word_hashes))
        num_shingles = len(word_hashes) - width + 1
        shingles = word_hashes[:num_shingles]
        for offset in range(1, width):
            shingles = (
                shingles ^ (shingles >> _HASH_SHIFT)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def among(self, texts: list[bytes]) -> np.ndarray:
        """Return a boolean matrix of the text pairs that meet the threshold, compared on their full shingle sets.

        The number of texts must be bounded, and each text must contain at least one word.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        shingles, row_indices = (
            shingles[order],
            np.repeat(np.arange(len(shingle_sets)), sizes)[order],
        )

        # Intersection sizes are the text-by-shingle incidence matrix times its transpose. Only shared shingles matter.
        is_first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        row_indices = row_indices[is_shared]
        col_indices = np.cumsum(is_first[is_shared]) - 1
        intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for block_start in range(
            0, col_indices.max(initial=-1) + 1, MATMUL_BLOCK_COLUMNS
        ):
            block = slice(
                *np.searchsorted(
                    col_indices, [block_start, block_start + MATMUL_BLOCK_COLUMNS]
                )
            )
            incidence = np.zeros(
                (len(shingle_sets), col_indices[block][-1] - block_start + 1),
                np.float32,
            )
            incidence[row_indices[block], col_indices[block] - block_start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
