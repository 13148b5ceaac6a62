"""Plan which lengths share a sequence: a configuration linear program, rounded.

The plan depends on the histogram of lengths alone, so its cost follows the
sequence length and not the number of documents.  A configuration says how
many pieces of each length one sequence holds.  The linear program asks for
as few sequences as cover the histogram.  Multiplicative weights solve it:
lengths that are covered less than others gain value, and a knapsack dynamic
program finds the configuration of the highest value.  It is rounded on the
way: each configuration is dealt in whole copies at once, so that the values
react to the pieces that are really left.  The last pieces go where they fit
best, from the point on that needs the fewest sequences.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: A configuration gets at most this part of the sequences that are still needed.
SHARE = 100
#: How strongly values favour lengths that are covered less than others, and long ones.
RATE, TILT = 0.001, 0.01
#: Parts of the pieces that may be left to best fit.
REST = (1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.0)

#: Configurations and how often to use each.
Plan = list[tuple[Counter, int]]


def best_configuration(values: np.ndarray, capacity: int) -> Counter:
    """The lengths, repeated ones included, that fit ``capacity`` at the highest total value."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = best[room - 1 :: -1][:room] + values[1 : room + 1]
        choice = int(options.argmax())
        if options[choice] > best[room - 1]:
            best[room], last[room] = options[choice], choice + 1
        else:
            best[room] = best[room - 1]
    chosen, room = Counter(), capacity
    while room > 0:
        if last[room]:
            chosen[int(last[room])] += 1
            room -= int(last[room])
        else:
            room -= 1
    return chosen


def next_configuration(left: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[Counter, int]:
    """The configuration of the highest value for the pieces left of ``counts``, and how often to use it."""
    lengths = np.arange(len(counts)) / capacity
    needed = left @ lengths
    open_share = needed / (counts @ lengths)
    behind = np.clip(left / np.maximum(counts, 1) / open_share - 1, -4, 4)
    values = np.where(left > 0, lengths * np.exp(RATE * behind + TILT * lengths), 0)
    one = Counter({length: min(n, int(left[length])) for length, n in best_configuration(values, capacity).items()})
    return one, min(max(1, int(needed / SHARE)), *(int(left[length]) // n for length, n in one.items()))


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that still takes it.

    Sequences that hold the same are filled together, so the cost does not grow with the number of pieces.
    """
    room: list[Plan] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, at = int(counts[length]), length
        while left:
            while at < capacity and not room[at]:
                at += 1
            one, times = room[at].pop() if room[at] else (Counter(), left)
            each = min(at // length, left)
            filled = min(times, left // each)
            if at < capacity and filled < times:
                room[at].append((one, times - filled))
            room[at - each * length].append((one + Counter({length: each}), filled))
            left -= each * filled
    return [group for same in room for group in same]


def sequences_of(groups: Plan) -> int:
    return sum(times for _, times in groups)


def rounded_program(counts: np.ndarray, capacity: int) -> Plan:
    """Deal configurations until few pieces are left, and those by best fit.

    Of the points at which best fit may take over, the last that needs the fewest sequences counts.
    """
    left, dealt, plans = counts.copy(), [], []
    for rest in REST:
        while left.sum() > rest * counts.sum():
            one, times = next_configuration(left, counts, capacity)
            dealt.append((one, times))
            for length, n in one.items():
                left[length] -= n * times
        plans.append(dealt + best_fit(left, capacity))
    return min(reversed(plans), key=sequences_of)


def plan(counts: np.ndarray, capacity: int) -> Plan:
    """Configurations and how often to use each; together they hold exactly ``counts`` pieces by length."""
    left = counts.astype(np.int64)
    whole, left[capacity] = int(left[capacity]), 0
    used = [(Counter({capacity: 1}), whole)] if whole else []
    return used + rounded_program(left, capacity) if left.any() else used
