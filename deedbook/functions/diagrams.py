"""Small binary decision diagrams (BDDs; Bryant, 1986) for Boolean functions whose variables are gate IDs.

A diagram is a flat sequence of decision nodes (*tests*), each three integers: a gate ID, the false branch and the true
branch. Branches 0 and 1 are the false and true terminals, and ``n + 2`` refers to node ``n``. The last node is the root.
"""

from array import array
from collections.abc import Mapping, Sequence
from itertools import batched

Definition = bool | Sequence[int]

MAX_TESTS = 64
_MAX_STEPS = 32 * MAX_TESTS


def substitute(
    diagram: Sequence[int], definitions: Mapping[int, Definition]
) -> Definition:
    """Replace each defined gate with its definition. Return the new diagram, or a bool if the result is constant.

    If this would need more than ``MAX_TESTS`` nodes, only gates with a constant value are replaced.
    """
    node_id = len(diagram) // 3 + 1
    while node_id > 1 and isinstance(
        value := definitions.get(diagram[3 * node_id - 6]), bool
    ):
        node_id = diagram[3 * node_id - 5 + value]
    if node_id <= 1:
        return bool(node_id)
    try:
        return _DiagramBuilder().rewrite(diagram, definitions)
    except OverflowError:
        constants = {
            gate: definitions[gate]
            for gate in diagram[::3]
            if isinstance(definitions.get(gate), bool)
        }
        return _DiagramBuilder().rewrite(diagram, constants)


class _DiagramBuilder:
    """Builds reduced ordered BDDs, highest gate ID first. Nodes are interned, so equivalent functions share an ID."""

    def __init__(self) -> None:
        self._nodes = [(-1, 0, 0), (-1, 1, 1)]
        self._numbers = {}
        self._choices = {}
        self._gates = set()

    def rewrite(
        self, diagram: Sequence[int], definitions: Mapping[int, Definition]
    ) -> Definition:
        root = self._load(diagram, definitions)
        serialized = array("q")
        self._store(root, serialized, {0: 0, 1: 1})
        if len(serialized) > 3 * MAX_TESTS:
            raise OverflowError
        return serialized or bool(root)

    def _load(
        self, definition: Definition, definitions: Mapping[int, Definition]
    ) -> int:
        if isinstance(definition, bool):
            return int(definition)
        node_ids = [0, 1]
        for gate, if_false, if_true in batched(definition, 3):
            condition = (
                self._load(definitions[gate], {})
                if gate in definitions
                else self._node(gate, 0, 1)
            )
            node_ids.append(
                self._choose(condition, node_ids[if_false], node_ids[if_true])
            )
        return node_ids[-1]

    def _store(self, node_id: int, serialized: array, positions: dict[int, int]) -> int:
        if node_id not in positions:
            gate, if_false, if_true = self._nodes[node_id]
            serialized.extend(
                [
                    gate,
                    self._store(if_false, serialized, positions),
                    self._store(if_true, serialized, positions),
                ]
            )
            positions[node_id] = len(positions)
        return positions[node_id]

    def _choose(self, condition: int, if_false: int, if_true: int) -> int:
        if condition <= 1 or if_false == if_true:
            return if_true if condition else if_false
        operands = condition, if_false, if_true
        if operands not in self._choices:
            if len(self._choices) > _MAX_STEPS or len(self._gates) > 2 * MAX_TESTS:
                raise OverflowError
            gate = max(self._nodes[node_id][0] for node_id in operands)
            cofactors = zip(
                *(
                    self._nodes[n][1:] if self._nodes[n][0] == gate else (n, n)
                    for n in operands
                )
            )
            self._choices[operands] = self._node(
                gate, *(self._choose(*branch) for branch in cofactors)
            )
        return self._choices[operands]

    def _node(self, gate: int, if_false: int, if_true: int) -> int:
        if if_false == if_true:
            return if_true
        if (node := (gate, if_false, if_true)) not in self._numbers:
            self._numbers[node] = len(self._nodes)
            self._nodes.append(node)
            self._gates.add(gate)
        return self._numbers[node]
