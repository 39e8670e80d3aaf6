"""Online best-fit bin packing in bounded space (Csirik and Johnson, Algorithmica 2001)."""

from __future__ import annotations

from collections import defaultdict, deque


class BestFitPacker:
    """Assigns each incoming item to the fullest open bin that can fit it.

    Bit ``n`` of a bitmask is set if an open bin has remaining capacity ``n``, so the best fit is
    the lowest set bit at or above the item's size. When a new bin is needed and ``open_bins`` are
    already open, the fullest one is closed permanently.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self.capacity = capacity
        self.open_bins = open_bins
        self.bins_used = self.bins_open = 0
        self._free_sizes = 0
        self._bins_by_free: defaultdict[int, deque[int]] = defaultdict(deque)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        fit_mask = self._free_sizes >> size
        if fit_mask:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.bins_used
            self.bins_used += 1
            if size < free_space and self.bins_open == self.open_bins:
                self._take(_lowest_set_bit(self._free_sizes))
        if size < free_space:
            self._bins_by_free[free_space - size].append(bin_id)
            self._free_sizes |= 1 << free_space - size
            self.bins_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        """Pop an open bin with exactly ``free_space`` remaining, in FIFO order; return its id."""
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self.bins_open -= 1
        return bins.popleft()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
