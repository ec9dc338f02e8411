"""A double-array trie (Aoe, 1989) with vectorised traversal from every position of a text."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np

NO_LABEL = 0


class DoubleArrayTrie:
    """Maps strings to integers. A node's child is at ``base[node] + label`` if ``check`` at that index is the node.

    A character's label is its frequency rank across the keys, which keeps the arrays dense.
    """

    def __init__(self, values: Mapping[str, int]):
        alphabet = [
            ord(character) for character, _ in Counter("".join(values)).most_common()
        ]
        self._labels = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._labels[alphabet] = np.arange(1, len(alphabet) + 1)
        char_to_label = {
            chr(code_point): label for label, code_point in enumerate(alphabet, 1)
        }
        base, check, value = {}, {}, {}
        occupied = bytearray([1])
        search_start = 1
        stack = [(0, 0, list(values))]
        while stack:
            node, depth, keys = stack.pop()
            children = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[node] = values[key]
                else:
                    children[char_to_label[key[depth]]].append(key)
            if children:
                occupied.extend(
                    bytes(
                        max(
                            0, occupied.rfind(1) + 2 * len(alphabet) + 2 - len(occupied)
                        )
                    )
                )
                base[node] = _find_free_base(
                    occupied, sorted(children), search_start if len(children) > 1 else 1
                )
                if len(children) > 1:
                    search_start = base[node] + 1
            for label, child_keys in children.items():
                occupied[base[node] + label], check[base[node] + label] = 1, node
                stack.append((base[node] + label, depth + 1, child_keys))
        self._base, self._check, self._value = (
            _as_array(entries, len(occupied), default)
            for entries, default in ((base, 0), (check, -1), (value, -1))
        )

    def labels(self, text: str) -> np.ndarray:
        """Return the label of each character, or ``NO_LABEL`` for characters that appear in no key."""
        return self._labels.take(
            np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
        )

    def matches(
        self, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, start positions, values)`` for the matching keys of each length."""
        starts = np.arange(len(labels))
        nodes = np.zeros(len(labels), np.int32)
        labels = np.append(labels, NO_LABEL)
        for length in count(1):
            children = self._base[nodes] + labels[starts + (length - 1)]
            active = np.flatnonzero(self._check[children] == nodes)
            if not len(active):
                return
            starts, nodes = starts[active], children[active]
            values = self._value[nodes]
            yield length, starts[values >= 0], values[values >= 0]


def _find_free_base(occupied: bytearray, labels: list[int], first_slot: int) -> int:
    """Return the lowest base that maps all ``labels`` (sorted ascending) to free slots at or after ``first_slot``."""
    slot = occupied.find(0, max(first_slot, labels[0]))
    while any(occupied[slot - labels[0] + label] for label in labels[1:]):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]


def _as_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
