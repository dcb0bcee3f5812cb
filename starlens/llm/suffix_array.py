"""Suffix arrays in linear time, by grouping suffixes and without renaming them.

A suffix belongs to the group of its Lyndon prefix. Groups are visited from
the greatest to the smallest; the nearest smaller suffix to the left of each
member moves up within its own group, by how many members point at it. Afterwards
one pass in suffix order, along the same pointers, sorts every group.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in order. The last element must be the unique smallest."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n  # of each position: where its group starts in ``order``
    size = [0] * (n + 1)  # of each group, by its start
    start = 0
    for i, p in enumerate(order):
        if i and text[p] != text[order[i - 1]]:
            start = i
        place[p], group[p] = i, start
        size[start] += 1
    smaller = _group_by_lyndon_prefix(order, place, group, size)

    free = list(range(n))  # next place in the group that starts here
    done = [False] * n
    order[0] = n - 1
    done[n - 1] = True
    for i in range(n):
        p = order[i] - 1
        while p >= 0 and not done[p]:
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            done[p] = True
            p = smaller[p]
    return order


def _group_by_lyndon_prefix(order: list[int], place: list[int], group: list[int], size: list[int]) -> list[int]:
    """Split the groups until each has one Lyndon prefix; return every suffix's previous smaller one."""
    smaller = [-1] * len(order)
    end = len(order)
    while end > 0:
        start = group[order[end - 1]]
        if end - start == 1:  # most groups: one suffix moves one other
            p = order[start]
            q = p - 1
            while q >= 0 and group[q] >= start:
                q = smaller[q]
            smaller[p] = q
            end = start
            if q >= 0 and size[g := group[q]] > 1:
                size[g] -= 1
                last = g + size[g]
                other = order[last]
                order[last], order[place[q]] = q, other
                place[other], place[q] = place[q], last
                group[q], size[last] = last, 1
            continue
        members = sorted(order[start:end])
        for p in members:
            q = p - 1
            while q >= 0 and group[q] >= start:
                q = smaller[q]
            smaller[p] = q
        end = start
        pointed = [q for p in members if (q := smaller[p]) >= 0]
        by_count: dict[int, list[int]] = {1: pointed}
        if len(set(pointed)) < len(pointed):
            by_count = {}
            for q, count in Counter(pointed).items():
                by_count.setdefault(count, []).append(q)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for q in by_count[count]:
                g = group[q]
                size[g] -= 1
                last = g + size[g]
                other = order[last]
                order[last], order[place[q]] = q, other
                place[other], place[q] = place[q], last
                moved[g] = moved.get(g, 0) + 1
            for g, many in moved.items():
                first = g + size[g]
                if size[g]:
                    size[first] = many
                    for i in range(first, first + many):
                        group[order[i]] = first
                else:
                    size[g] = many
    return smaller
