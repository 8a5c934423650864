"""Linear suffix sorting by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last symbol must be the only smallest one.

    First every suffix joins the group of its longest Lyndon prefix. Groups are
    closed from the highest down: each member points to the nearest earlier
    suffix of a lower group, and that suffix's prefix grows by the closed one,
    which moves it up within its own group. Then the suffixes are placed in
    ascending order: each placed suffix puts the one before it, and those that
    it points to, at the next free place of their groups. No names are computed
    again, so the work grows in proportion to the text.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n + [-1], [0] * n  # group[-1] stands for "before the text"
    first = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[first]]:
            first = at
        place[suffix], group[suffix] = at, first
        size[first] += 1

    smaller = [-1] * n
    end = n
    while end:
        first = group[order[end - 1]]
        grown: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            before = suffix - 1
            while group[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                grown[before] = grown.get(before, 0) + 1
        end = first
        # Suffixes that grew by more copies of the closed prefix end up higher.
        for times in sorted(set(grown.values()), reverse=True):
            moving = [suffix for suffix, count in grown.items() if count == times]
            for suffix in moving:
                own = group[suffix]
                size[own] -= 1
                last = own + size[own]
                other, at = order[last], place[suffix]
                order[at], place[other] = other, at
                order[last], place[suffix] = suffix, last
            for suffix, start in [(s, group[s] + size[group[s]]) for s in moving]:
                group[suffix] = start
                size[start] += 1

    free, placed, result = list(range(n)), bytearray(n), [0] * n
    result[0] = n - 1
    placed[n - 1] = 1
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            placed[suffix] = 1
            suffix = smaller[suffix]
    return result
