"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Within a band of set sizes, similar sets have a bounded Hamming distance. The feature domain is
split into partitions, and each partition into cells. For every fixed-size subset of a partition's
cells, a set's features in those cells form one signature. A differing feature changes only the
signatures that include its cell, and there are more signatures than can change, so similar sets
always share at least one.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from sluiceway.llm.shingles import mix_hash_bits

# With fewer partitions, the features of a small set would collide in one cell too often.
_MIN_PARTS = 64


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard ``threshold``, using each partition's ``chosen``-cell subsets."""

    threshold: Fraction
    cells: int = 3
    chosen: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.chosen <= self.cells:
            raise ValueError(f"{self} is out of range")

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size needs signatures.

        Band b covers sizes with bit length b. Two sets are matched in the smaller set's band.
        """
        return range(
            math.ceil(size * self.threshold).bit_length(), size.bit_length() + 1
        )

    def max_distance(self, size: int) -> int:
        """Return the maximum Hamming distance between similar sets, given the smaller ``size``."""
        return math.floor(size * (1 - self.threshold) / self.threshold)

    def signatures(self, features: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(band, prefix_length, signatures)`` for each band of a non-empty set.

        Under any global signature ordering, two similar sets share a signature in their prefixes.
        Subsets without features would match unrelated sets, so they are used only to pad a prefix.
        """
        subsets = list(itertools.combinations(range(self.cells), self.chosen))
        subsets_per_cell = math.comb(self.cells - 1, self.chosen - 1)
        for band in self.bands(len(features)):
            max_size = (1 << band) - 1
            n_partitions = max(self.max_distance(max_size) + 1, _MIN_PARTS)
            prefix_length = (
                subsets_per_cell * self.max_distance(min(len(features), max_size)) + 1
            )

            cell_sums = np.zeros(n_partitions * self.cells, dtype=np.uint64)
            np.add.at(cell_sums, (features % len(cell_sums)).astype(np.intp), features)
            subset_sums = (
                cell_sums.reshape(n_partitions, self.cells)[:, subsets]
                .sum(axis=2)
                .ravel()
            )

            subset_indices = np.argsort(subset_sums == 0, kind="stable")[
                : max(np.count_nonzero(subset_sums), prefix_length)
            ]
            position_hashes = mix_hash_bits(
                (subset_indices * 64 + band).astype(np.uint64)
            )
            yield band, prefix_length, (
                subset_sums[subset_indices] + position_hashes
            ).view(np.int64)
