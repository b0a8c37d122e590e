"""Shortest paths through a layered lattice with integer costs, using the auction algorithm (Bertsekas, 1991)."""

from collections.abc import Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

# Outgoing arcs (cost, head) for each state in a layer, in tie-breaking order. With n states, a head below n is a
# state in the same layer, and n + s is state s in the next layer. Zero-cost cycles are not allowed.
type Layer = Sequence[Sequence[tuple[int, int]]]


class Transition(NamedTuple):
    """A path step, identified by layer, source state and outgoing arc index."""

    layer: int
    state: int
    arc: int


class AuctionSolver:
    """Shortest-path solver that maintains node prices for one target state after the last layer.

    Invariant: a node's price never exceeds an outgoing arc's cost plus the price at its head. This holds across start
    states, so later searches reuse the prices raised by earlier ones.
    """

    def __init__(self, layers: Sequence[Layer], end_state: int):
        self._states = n_states = len(layers[0])
        self._arcs = [
            [(cost, layer_index * n_states + head) for cost, head in arcs]
            for layer_index, layer in enumerate([*layers, [()] * n_states])
            for arcs in layer
        ]
        self._end = len(layers) * n_states + end_state
        min_costs = (
            min(cost for arcs in layer for cost, head in arcs if head >= n_states)
            for layer in reversed(layers)
        )
        lower_bounds = list(accumulate(min_costs, initial=0))[::-1]
        reaching = self._nodes_reaching_the_end()
        self.prices = [
            lower_bounds[node // n_states] if node in reaching else inf
            for node in range(len(self._arcs))
        ]

    def cheapest_path(self, start: int) -> tuple[int, list[Transition]] | None:
        """Return the minimum cost and path from a first-layer state, or None if no path exists. Ties use arc order."""
        if self.prices[start] == inf:
            return None
        self._bid_from(start)
        return self.prices[start], self._first_tight_path(start)

    def _bid_from(self, start: int) -> None:
        """Extend the path along its best arc if tight; otherwise raise the last node's price and contract the path."""
        prices, path = self.prices, [start]
        while (node := path[-1]) != self._end:
            bid, best_head = min(
                [(cost + prices[head], head) for cost, head in self._arcs[node]]
            )
            if prices[node] == bid:
                path.append(best_head)
            else:
                prices[node] = bid
                if node != start:
                    path.pop()

    def _first_tight_path(self, start: int) -> list[Transition]:
        """Search depth-first along tight arcs (cost equals price drop), giving a shortest path once prices converge."""
        prices, stack, visited = self.prices, [(start, -1)], {start}
        while stack[-1][0] != self._end:
            node, last_arc = stack.pop()
            for arc, (cost, head) in enumerate(self._arcs[node]):
                if (
                    arc > last_arc
                    and head not in visited
                    and prices[node] == cost + prices[head]
                ):
                    visited.add(head)
                    stack += [(node, arc), (head, -1)]
                    break
        return [
            Transition(*divmod(node, self._states), arc) for node, arc in stack[:-1]
        ]

    def _nodes_reaching_the_end(self) -> set[int]:
        predecessors = [[] for _ in self._arcs]
        for node, arcs in enumerate(self._arcs):
            for _, head in arcs:
                predecessors[head].append(node)
        visited, frontier = set(), {self._end}
        while frontier:
            visited |= frontier
            frontier = {
                tail for node in frontier for tail in predecessors[node]
            } - visited
        return visited


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into one, with an arc for the shortest path between each state pair, in tie-breaking order."""
    states = range(len(layers[0]))
    solvers = [AuctionSolver(layers, end) for end in states]

    def build_arcs(start: int) -> list[tuple[int, int]]:
        paths = (
            (solver.cheapest_path(start), len(states) + end)
            for end, solver in enumerate(solvers)
        )
        return [
            (cost, head)
            for _, cost, head in sorted(
                (path[1], path[0], head) for path, head in paths if path
            )
        ]

    return [build_arcs(start) for start in states]


def best_path_states(layers: Sequence[Layer], start: int, end: int) -> list[int]:
    """Return the shortest path's entry state for each layer, followed by `end`."""
    entry_states = {}
    for transition in AuctionSolver(layers, end).cheapest_path(start)[1]:
        entry_states.setdefault(transition.layer, transition.state)
    return [*entry_states.values(), end]
