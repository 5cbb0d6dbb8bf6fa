"""Suffix sorting in linear time by grouping.

Each suffix starts with a longest Lyndon word, one that is smaller than all its own proper suffixes. Suffixes are first
grouped by these words, in the order of the words; then one ascending pass puts every group in order. No suffix is
ever renamed.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of `text` in ascending order. Symbols are integers of any size."""
    n = len(text)
    # A group is an interval of `order`, known by its first place. At first it holds the suffixes with one first symbol.
    order = sorted(range(n), key=text.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * n
    first = 0
    for k, i in enumerate(order):
        if k and text[i] != text[order[k - 1]]:
            first = k
        place[i], group[i], last[first] = k, first, k

    # From the highest group down. The nearest suffix before i that is in a lower group is the nearest smaller one; its
    # word goes on with the word of i, once for each such i, so it moves up within its group.
    smaller = [-1] * n
    end = n - 1
    while end >= 0:
        start = group[order[end]]
        longer: Counter[int] = Counter()
        for i in sorted(order[start : end + 1]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                longer[j] += 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in longer.items():
            moved.setdefault((times, group[j]), []).append(j)
        for (_, old), suffixes in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            top = last[old]
            for k, j in enumerate(suffixes):
                here, there = place[j], top - k
                other = order[there]
                order[here], order[there] = other, j
                place[other], place[j] = here, there
            new = top - len(suffixes) + 1
            last[old] = new - 1
            last[new] = top
            for j in suffixes:
                group[j] = new
        end = start - 1

    # Two suffixes of one group differ in what follows their common word, which is the next smaller suffix of either.
    # Going up through all suffixes, each one places those whose next smaller suffix it is. Behind the end is the least.
    free = group[:]  # the next free place of a group, under the group's first place
    for first in set(group):
        free[first] = first
    found = [0] * n

    def place_before(i: int, stop: int) -> None:
        j = i - 1
        while j != stop:
            g = group[j]
            found[free[g]] = j
            free[g] += 1
            j = smaller[j]

    place_before(n, -1)
    for k in range(n):
        place_before(found[k], smaller[found[k]])
    return found
