"""Exact top-k cosine similarity search over a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from tallyhouse.llm.text.arrays import run_start_mask, concat_ranges, runs
from tallyhouse.llm.toxicity.terms import Vectors

BLOCK_SIZE = 128

# Round similarities before comparing them so that ties don't depend on floating-point summation order.
_DECIMALS = 9


class BlockMaxIndex:
    """Inverted index over non-empty vectors that stores the maximum weight of each posting list block.

    The maxima give an upper bound on the score of any vector in a block. A search visits blocks by descending
    bound and prunes those that can't beat the k-th best score, so the result matches a full scan.
    A cell is one term's postings in one block. Empty cells aren't stored, so size is linear in the posting count.
    """

    def __init__(
        self, vectors: Vectors, num_dimensions: int, block_size: int = BLOCK_SIZE
    ) -> None:
        # Cluster vectors by their highest-weighted term to keep the upper bounds tight.
        top_entries = np.lexsort((vectors.weights, vectors.terms.owners()))[
            vectors.terms.offsets[1:] - 1
        ]
        self._rows = np.lexsort(
            (vectors.weights[top_entries], vectors.terms.values[top_entries])
        )
        self._block_size = block_size
        self._block_count = -(-len(self._rows) // block_size)

        sorted_vectors = vectors.take(self._rows)
        order = np.argsort(sorted_vectors.terms.values, kind="stable")
        positions = sorted_vectors.terms.owners()[order]
        self._weights = sorted_vectors.weights[order]
        terms = sorted_vectors.terms.values[order]
        blocks = positions // block_size
        self._places = positions % block_size
        self._starts, self._sizes = runs(run_start_mask(terms, blocks))
        self._blocks, self._maxima = blocks[self._starts], np.maximum.reduceat(
            self._weights, self._starts
        )
        self._first_cells = np.searchsorted(
            terms[self._starts], np.arange(num_dimensions + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the top k vectors that share a term with the query.

        Results are sorted by descending similarity, with ties broken by lowest row index.
        """
        first_cells = self._first_cells[terms]
        cell_counts = self._first_cells[terms + 1] - first_cells
        cells = concat_ranges(first_cells, cell_counts)
        cell_weights = np.repeat(weights, cell_counts)
        upper_bounds = np.bincount(
            self._blocks[cells], cell_weights * self._maxima[cells]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        batch_size, threshold = 4, 10.0**-_DECIMALS
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            scores = self._score(cells, cell_weights, blocks)
            hits = np.flatnonzero(scores >= threshold)
            positions = (
                blocks[hits // self._block_size] * self._block_size
                + hits % self._block_size
            )
            rows = np.concatenate([rows, self._rows[positions]])
            cosines = np.concatenate([cosines, scores[hits]])
            top_k = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[top_k], cosines[top_k]
            if len(top_k) == k:
                threshold = cosines[-1]
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= threshold
                ]
            batch_size *= 4
        return rows, cosines

    def _score(
        self, cells: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities for the vectors in ``blocks``, in block order, from query cells and weights."""
        block_starts = np.full(self._block_count, -1)
        block_starts[blocks] = np.arange(len(blocks)) * self._block_size
        starts = block_starts[self._blocks[cells]]
        in_blocks = starts >= 0
        cells = cells[in_blocks]
        weights = weights[in_blocks]
        starts = starts[in_blocks]
        sizes = self._sizes[cells]
        postings = concat_ranges(self._starts[cells], sizes)
        score_indices = np.repeat(starts, sizes) + self._places[postings]
        return np.bincount(
            score_indices, np.repeat(weights, sizes) * self._weights[postings]
        ).round(_DECIMALS)
