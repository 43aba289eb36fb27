"""Double-array tries of number sequences, built and walked with whole arrays at a time.

A state is a slot of two arrays.  The child of state ``s`` for a symbol is the
slot ``base[s] + symbol``, if ``check`` there names ``s``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A state with so many children gets a range of slots of its own; the others share one.
_CROWDED = 16


class DoubleArray(NamedTuple):
    """State 0 is the root."""

    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each state for its symbol, and whether there is one."""
        slots = self.base[states] + symbols
        return slots, self.check[slots] == states


def _nodes(sequences: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and symbol of each node after the root, and the node at which each sequence ends."""
    parents, symbols, last, total = [], [], np.zeros(len(sequences), np.int64), 1
    for column in sequences.T:
        live = np.flatnonzero(column >= 0)
        children, which = np.unique(last[live] * alphabet + column[live], return_inverse=True)
        parents.append(children // alphabet)
        symbols.append(children % alphabet)
        last[live] = total + which
        total += len(children)
    return np.concatenate(parents), np.concatenate(symbols), last


def double_array(sequences: np.ndarray, alphabet: int) -> tuple[DoubleArray, np.ndarray]:
    """The trie of the rows of ``sequences``, and the state that accepts each row.

    Symbols are below ``alphabet``; -1 fills up shorter rows.
    """
    parents, symbols, last = _nodes(sequences, alphabet)
    children = np.bincount(parents, minlength=len(parents) + 1)
    first = np.cumsum(children) - children
    offset = np.zeros(len(children), np.int64)
    # slots below the alphabet stay empty: states without children lead there
    crowded = np.flatnonzero(children >= _CROWDED)
    offset[crowded] = alphabet * (1 + np.arange(len(crowded)))
    start = alphabet * (1 + len(crowded))
    waiting = np.flatnonzero((children > 0) & (children < _CROWDED))
    room = 6 * int(children[waiting].sum()) + alphabet
    taken, owner, draw = np.zeros(room + alphabet, bool), np.zeros(room + alphabet, np.int64), np.random.default_rng(0)
    while len(waiting):
        offset[waiting] = draw.integers(0, room, len(waiting))
        n = children[waiting]
        mine = np.repeat(np.arange(len(waiting)), n)
        row = np.repeat(first[waiting], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        slots = np.repeat(offset[waiting], n) + symbols[row]
        owner[slots] = mine
        clash = np.bincount(mine, taken[slots] | (owner[slots] != mine), len(waiting)) > 0
        taken[slots[~clash[mine]]] = True
        offset[waiting[~clash]] += start
        waiting = waiting[clash]
    slot = np.concatenate([[0], offset[parents] + symbols])
    base, check = np.zeros(start + room + alphabet, np.int32), np.full(start + room + alphabet, -1, np.int32)
    base[slot] = offset
    check[slot[1:]] = slot[parents]
    return DoubleArray(base, check), slot[last]
