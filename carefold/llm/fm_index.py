"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized multi-pattern search.

Neither the text nor a plain suffix array is stored. The Burrows-Wheeler transform (BWT) and the
suffix positions are both bit-packed wavelet trees in the wavelet matrix layout (Claude, Navarro
and Ordóñez, 2015). The BWT tree supports backward search. It is shaped by symbol frequency,
so its levels use less than one bit per symbol above the text's entropy. The position tree is
balanced and is used to find the first occurrence of a match.
"""

import numpy as np

# Terminates each passage of an indexed text. Matches never span a separator.
SEPARATOR = 0


class WaveletLevel:
    """A bit vector with one bit per value and a precomputed rank for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._earlier = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.size = len(bits)
        self.n_zeros = len(bits) - int(popcounts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        prefix_bits = self._words.take(word_indices) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._earlier.take(word_indices) + np.bitwise_count(prefix_bits)

    def descend(
        self, positions: np.ndarray, ranks: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Map `positions` to the next level, following the branches selected by `bits`."""
        return np.where(bits, ranks + self.n_zeros, positions - ranks)


def _partition_by_bit(values: np.ndarray, bit: int) -> tuple[WaveletLevel, np.ndarray]:
    """Return the wavelet level for `bit` and the values stably partitioned by it, zeros first."""
    is_set = (values & bit) != 0
    return WaveletLevel(is_set), np.concatenate(
        [values.compress(~is_set), values.compress(is_set)]
    )


def _build_balanced_tree(values: np.ndarray) -> dict[int, WaveletLevel]:
    """Build one wavelet level per bit, most significant first."""
    levels = {}
    for shift in reversed(range(int(values.max()).bit_length())):
        levels[1 << shift], values = _partition_by_bit(values, 1 << shift)
    return levels


def _build_compressed_tree(codes: np.ndarray) -> dict[int, WaveletLevel]:
    """Build one level per bit of `_build_prefix_codes`, lowest first, dropping exhausted codes."""
    levels, bit = {}, 1
    while len(codes):
        levels[bit], codes = _partition_by_bit(codes, bit)
        bit *= 2
        codes = codes[: np.count_nonzero(codes >= 2 * bit)]
    return levels


def _build_prefix_codes(counts: np.ndarray) -> np.ndarray:
    """Build Shannon codes from positive symbol counts, read from the low bit up to a sentinel 1.

    Leaves take the last nodes at each depth, so longer codes keep their positions in the next level.
    """
    lengths = np.frexp(np.maximum((counts.sum() - 1) // counts, 1))[1]
    codes = np.zeros(len(counts), np.uint32)
    nodes = np.zeros(1, np.uint32)
    for depth in range(1, lengths.max() + 1):
        leaf_symbols = np.flatnonzero(lengths == depth)
        nodes = np.concatenate([nodes, nodes | (1 << depth - 1)])
        nodes, leaves = np.split(nodes, [len(nodes) - len(leaf_symbols)])
        codes[leaf_symbols] = leaves | (1 << depth)
    return codes


def _build_suffix_array(text: np.ndarray, separator: int) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each separator sorts as a distinct symbol, so passage length bounds the number of iterations.
    """
    n_separators = np.cumsum(text == separator)
    ranks = text + np.where(
        text == separator, n_separators, (text > separator) * n_separators[-1]
    )
    step = 1
    while True:
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        step *= 2


class FMIndex:
    """An FM-index over passages of positive symbols, each terminated by `SEPARATOR`."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._codes = _build_prefix_codes(np.maximum(np.bincount(text), 1))
        # Suffixes are sorted by code, which matches the tree's leaf order. Traversing the tree
        # therefore performs the full last-to-first (LF) mapping without a symbol count table.
        encoded = self._codes[text]
        suffix_array = _build_suffix_array(encoded, self._codes[SEPARATOR]).astype(
            np.uint32
        )
        self._preceding = _build_compressed_tree(np.roll(encoded, 1)[suffix_array])
        self._positions = _build_balanced_tree(suffix_array)

    @property
    def bits_per_symbol(self) -> float:
        """The mean code length per symbol in the BWT."""
        return sum(level.size for level in self._preceding.values()) / self._size

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        end_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of `ends`, using backward search.

        `query` uses the same alphabet as the indexed text. A match is capped at `max_lengths`
        symbols and must occur in the indexed text with an exclusive end less than `end_limits`.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(max_lengths > 0)
        ranges = np.repeat([[0], [self._size]], len(active), axis=1)
        length = 0
        while len(active):
            length += 1
            prev_counts = ranges[1] - ranges[0]
            ranges = self._prepend(ranges, query[ends[active] - length])
            counts = ranges[1] - ranges[0]
            is_match = counts > 0
            # The first occurrence only needs rechecking if the occurrence count dropped.
            narrowed = np.flatnonzero(is_match & (counts < prev_counts))
            if len(narrowed):
                first_ends = self._first_position(ranges[:, narrowed]) + length
                is_match[narrowed] = first_ends < end_limits[active[narrowed]]
            lengths[active[is_match]] = length
            is_match &= max_lengths[active] > length
            active = active[is_match]
            ranges = ranges.compress(is_match, axis=1)
        return lengths

    def _prepend(self, ranges: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the suffix ranges after prepending one symbol to each pattern."""
        # Sort by code length so the patterns that continue to the next level form a single slice.
        codes = self._codes.take(symbols)
        order = np.argsort(np.frexp(codes)[1].astype(np.uint8), kind="stable")
        codes = codes.take(order)
        ranges = ranges.take(order, axis=1)
        result = np.empty_like(ranges)
        for bit, level in self._preceding.items():
            ranges = level.descend(
                ranges, level.ones_before(ranges), (codes & bit) != 0
            )
            n_done = np.count_nonzero(codes < 4 * bit)
            if n_done:
                next_size = (
                    self._preceding[2 * bit].size if 2 * bit in self._preceding else 0
                )
                result[:, order[:n_done]] = (
                    ranges[:, :n_done] + self._size - level.size - next_size
                )
                codes = codes[n_done:]
                order = order[n_done:]
                ranges = ranges[:, n_done:]
        return result

    def _first_position(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum text position in each non-empty suffix range."""
        min_positions = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._positions.items():
            ranks = level.ones_before(ranges)
            all_set = ranks[1] - ranks[0] == ranges[1] - ranges[0]
            min_positions += all_set * bit
            ranges = level.descend(ranges, ranks, all_set)
        return min_positions
