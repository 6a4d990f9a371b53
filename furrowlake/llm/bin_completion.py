"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item, and tries only
undominated completions. A branch is pruned once it wastes too much capacity to beat the incumbent, which is
initialised with best-fit decreasing and improved by applying the same heuristic to finish partial packings.

Items of equal size are interchangeable, so remaining items are counted by size. Sets of sizes are integer bitmasks.
"""

from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    residual_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        feasible_mask = residual_mask >> size
        residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
        bin_items = bins_by_residual[residual].pop() if residual < capacity else ()
        if residual < capacity and not bins_by_residual[residual]:
            residual_mask ^= 1 << residual
        bins_by_residual[residual - size].append((*bin_items, size))
        residual_mask |= 1 << residual - size
    return [bin_items for bins in bins_by_residual for bin_items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count (Martello and Toth, 1990), counting unusable space beside large items."""
    large_sizes = [size for size in sizes if 2 * size > capacity]
    entries = [(size, False) for size in sizes if 2 * size <= capacity] + [
        (capacity - size, True) for size in large_sizes
    ]
    overflow = 0
    for amount, is_residual in sorted(entries):
        overflow = max(overflow - amount, 0) if is_residual else overflow + amount
    return len(large_sizes) + -(-overflow // capacity)


class _SearchState:
    """The unpacked items and the remaining step budget of the search.

    ``present`` is a bitmask of the available sizes. ``gaps`` is a bitmask of ``capacity - size`` for those sizes.
    """

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.counts = [0] * (capacity + 1)
        self.present = self.gaps = 0
        self.put(*sizes)

    def put(self, *sizes: int) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size
            self.gaps |= 1 << self.capacity - size

    def take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size
            self.gaps ^= 1 << self.capacity - size

    def sizes(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def bins(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, fullest first.

        A yielded bin's items are removed from the state until the generator resumes.
        """
        largest = self.present.bit_length() - 1
        self.take(largest)
        residual = self.capacity - largest
        for waste in range(min(residual, max_waste) + 1):
            for completion in self._summing_to(residual - waste, largest):
                if not self._is_dominated(completion, waste):
                    yield (largest, *completion)
        self.put(largest)

    def _summing_to(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets that sum to ``total``, fewest items first, to save small items for nearly full bins."""
        smallest = (self.present & -self.present).bit_length() - 1
        if total == 0:
            yield ()
        elif self.present:
            for num_items in range(-(-total // max_size), total // smallest + 1):
                self.steps -= 1
                yield from self._sets(num_items, total, max_size)

    def _sets(self, num_items: int, total: int, max_size: int) -> Iterator[Bin]:
        """Yield subsets of ``num_items`` items, none larger than ``max_size``, that sum to ``total``.

        Each subset is sorted in descending order, and subsets with larger items come first.
        """
        smallest = (self.present & -self.present).bit_length() - 1
        lower = -(-total // num_items)
        upper = min(max_size, total - (num_items - 1) * smallest)
        candidate_mask = (
            self.present & ((2 << upper) - (1 << lower)) if 0 < lower <= upper else 0
        )
        if num_items == 2:
            candidate_mask &= self.gaps >> self.capacity - total
        while candidate_mask and self.steps > 0:
            self.steps -= 1
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            self.take(size)
            for rest in (
                self._sets(num_items - 1, total - size, size) if num_items > 1 else [()]
            ):
                yield (size, *rest)
            self.put(size)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item could be added, replace a smaller item, or replace several of no greater total."""
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        dominating_mask = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_mask |= (multi_item_sums | single_item_sums | 1) << gain
        return bool(dominating_mask & self.present)


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of sizes 1 to ``capacity``. The packing is never worse than best-fit decreasing, and it is optimal
    unless the search is stopped after trying ``max_steps`` items."""
    best, lower_bound, total_size = (
        best_fit_decreasing(sizes, capacity),
        bin_count_lower_bound(sizes, capacity),
        sum(sizes),
    )
    state, packed, waste = _SearchState(sizes, capacity, max_steps), [], 0
    # During the first descent, finish the partial packing with best fit each time the number of unfilled bins halves.
    next_best_fit_depth = len(best) // 2

    def get_waste_budget() -> int:
        """Return how much more capacity can be wasted while still using one bin fewer than the best packing."""
        return (len(best) - 1) * capacity - total_size - waste

    branches = [state.bins(get_waste_budget())]
    while branches and len(best) > lower_bound and state.steps > 0:
        if len(packed) == len(branches):
            waste -= capacity - sum(packed.pop())
        bin_items = next(branches[-1], None)
        if bin_items is None:
            branches.pop()
            continue
        packed.append(bin_items)
        waste += capacity - sum(bin_items)
        if get_waste_budget() >= 0 and (
            not state.present or len(packed) == next_best_fit_depth
        ):
            next_best_fit_depth += (len(best) - next_best_fit_depth + 1) // 2
            best = min(
                best, packed + best_fit_decreasing(state.sizes(), capacity), key=len
            )
        if get_waste_budget() >= 0 and state.present:
            branches.append(state.bins(get_waste_budget()))
    return best
