"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from mcqspark.llm.texts import HASH_BITS, LOW, mix

_EMPTY = np.uint64((1 << 64) - 1)
_STEP = 0x9E3779B97F4A7C15
_HALF = np.uint64(32)


def signatures(keys: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """A row of ``slots`` values per set; two sets agree in a slot as often as they are similar.

    ``keys`` hold a set's index in the upper 16 bits and an element's hash below. Each element
    walks through the slots in a random order of its own and leaves the value (step, random
    number); a slot keeps the smallest. All elements take their steps together: once every slot of
    a set is filled, later steps can only bring larger values, so its elements stop. A set with
    many elements stops after the first steps, a set with one element fills all slots alone.
    An empty set's row stays at the largest value.
    """
    best = np.full(sets * slots, _EMPTY, dtype=np.uint64)
    owner, element = (keys >> HASH_BITS).astype(np.int64), mix(keys & LOW)
    order = None
    for step in range(slots):
        draw = mix(element + np.uint64((step + 1) * _STEP % (1 << 64)))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> _HALF).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        np.minimum.at(best, owner * slots + slot, (np.uint64(step) << _HALF) | (draw >> _HALF))
        going = (best.reshape(sets, slots) == _EMPTY).any(axis=1)[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(going.sum()), 1))
            first = pick[going]
            order[np.arange(len(first)), first] = 0
        elif not going.all():
            order = order[going]
        owner, element = owner[going], element[going]
    return best.reshape(sets, slots)
