"""A word-level suffix automaton that reports, after each appended word, where the text's suffixes last occurred.

The suffixes of the text are the states on the suffix-link path from the newest state to the root.
Each state is labelled with the last end position of its strings (its "colour"), and appending a word updates
that whole path. Path segments of one colour are stored as the splay trees of a link-cut tree (Sleator and Tarjan,
1983), so the update is a single access operation that visits O(log n) segments, amortized.
"""

from collections.abc import Hashable

_NONE, _ROOT = 0, 1


class SuffixAutomaton:
    """The suffix automaton of Blumer et al. (1985), built incrementally one word at a time."""

    def __init__(self):
        self._moves: list[dict] = [{}, {}]
        self._link = [_NONE, _NONE]
        self._length = [0, 0]
        self._whole = _ROOT
        self._paths = _LinkCutTree()

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return ``(distance, length)`` for each position at which a suffix last ended.

        ``length`` is the length of the longest suffix that also ends ``distance`` words earlier.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        state, end = self._whole, length[self._whole] + 1
        self._whole = new_state = self._add_state({}, _ROOT, end)
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state:
            target = transitions[state][word]
            link[new_state] = (
                target
                if length[target] == length[state] + 1
                else self._split(state, word, target)
            )
        segments = self._paths.recolour(new_state, link[new_state], end)
        return [
            (end - last_end, length[deepest])
            for deepest, last_end in segments
            if deepest != _ROOT
        ]

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` into a separate state for its shorter strings, which have just occurred again."""
        transitions, link = self._moves, self._link
        link[target] = clone = self._add_state(
            transitions[target].copy(), link[target], self._length[state] + 1
        )
        self._paths.insert_above(target, clone)
        while state and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def _add_state(self, transitions: dict, link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return self._paths.add_node()


class _LinkCutTree:
    """A rooted tree decomposed into preferred paths, each with a single colour.

    Each path is a splay tree ordered by depth, with shallower nodes on the left. The splay root stores the
    colour, and its ``_up`` entry is the path-parent pointer.
    """

    def __init__(self):
        self._left, self._right, self._up, self._colour = (
            [_NONE, _NONE] for _ in range(4)
        )

    def add_node(self) -> int:
        for values in (self._left, self._right, self._up, self._colour):
            values.append(_NONE)
        return len(self._up) - 1

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the same path as ``node``."""
        self._splay(node)
        left, parents = self._left, self._up
        if left_child := left[node]:
            left[new_node], parents[left_child] = left_child, new_node
        left[node], parents[new_node] = new_node, node

    def recolour(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Attach ``leaf`` to ``parent`` and merge it with all its ancestors into one path of the given ``colour``.

        Returns the deepest node and previous colour of each segment merged into the new path.
        """
        right = self._right
        parents = self._up
        colours = self._colour
        parents[leaf] = parent
        segments, child = [], leaf
        while node := parents[child]:
            self._splay(node)
            segments.append((node, colours[node]))
            if detached := right[node]:
                colours[detached] = colours[node]
            right[node], child = child, node
        colours[child] = colour
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        old_root = node
        while node in (left[parent := parents[node]], right[parent]):
            old_root, grandparent = parent, parents[parent]
            if parent in (left[grandparent], right[grandparent]):
                old_root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        self._colour[node] = self._colour[old_root]

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[node]
        grandparent = parents[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[node]
        if inner_child:
            parents[inner_child] = parent
        opposite_side[node], parents[parent], parents[node] = parent, node, grandparent
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
