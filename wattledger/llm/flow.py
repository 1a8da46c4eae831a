"""Per-source quotas and min-cost token allocation from document pools shared between sources."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
# The sorted sources that a document belongs to.
SourceCombination = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Split ``budget`` by weight, redistributing any excess over a source's cap to the other sources."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(
                caps[source],
                budget * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def allocate_tokens(
    capacities: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    epochs: int,
) -> dict[Source, Counter[SourceCombination]]:
    """Allocate tokens to each source from each pool (source combination) using min-cost max-flow.

    A pool's tokens can be used up to ``epochs`` times. They enter the network through parallel arcs,
    each with a capacity of 1/16 epoch, where the k-th arc costs k per token. This is a piecewise linear
    approximation of the squared repetition rate. Arcs from pools to sources have zero cost, so the
    shortest augmenting paths use the cheapest unsaturated arc, and arcs can be saturated in order.
    """
    network = _FlowNetwork(quotas)
    # Once a pool has no augmenting path it never regains one, so it can be dropped.
    active_pools = list(capacities)
    for step in range(1, epochs * STEPS_PER_EPOCH + 1):
        active_pools = [
            pool
            for pool in active_pools
            if network.fill(pool, capacities[pool] * step // STEPS_PER_EPOCH)
        ]
    return {source: +tokens_by_pool for source, tokens_by_pool in network.drawn.items()}


class _FlowNetwork:
    """Current flow state. Path search runs over sources, so its cost does not grow with the number of pools."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.drawn = {source: Counter() for source in quotas}
        self.unmet, self.used = dict(quotas), Counter()
        # shared[a][b] lists the pools that source a has drawn from and that include source b.
        self.shared = {source: defaultdict(list) for source in quotas}
        # Sources with no path to an unmet quota.
        self.dead_ends = set()

    def fill(self, pool: SourceCombination, target: int) -> bool:
        """Augment flow from ``pool`` until ``target`` tokens are used. Return whether the target was reached."""
        while self.used[pool] < target:
            if not (path := self._augmenting_path(pool)):
                return False
            (_, last_source), reverse_arcs = path[-1], [
                (source, next_pool) for (_, source), (next_pool, _) in pairwise(path)
            ]
            amount = min(
                target - self.used[pool],
                self.unmet[last_source],
                *(self.drawn[s][p] for s, p in reverse_arcs),
            )
            for arc_pool, source in path:
                self._draw(source, arc_pool, amount)
            for source, arc_pool in reverse_arcs:
                self.drawn[source][arc_pool] -= amount
            self.used[pool] += amount
            self.unmet[last_source] -= amount
        return True

    def _draw(self, source: Source, pool: SourceCombination, amount: int) -> None:
        if not self.drawn[source][pool]:
            for neighbor in pool:
                self.shared[source][neighbor].append(pool)
        self.drawn[source][pool] += amount

    def _augmenting_path(
        self, start_pool: SourceCombination
    ) -> list[tuple[SourceCombination, Source]] | None:
        """Find a path to an unmet quota by BFS. Each arc frees tokens that its source drew from the next pool."""
        queue = deque(
            [(start_pool, source)]
            for source in start_pool
            if source not in self.dead_ends
        )
        visited = set(start_pool)
        if direct_path := next(
            (path for path in queue if self.unmet[path[-1][1]] > 0), None
        ):
            return direct_path
        while queue:
            path = queue.popleft()
            _, source = path[-1]
            for neighbor, pools in self.shared[source].items():
                while pools and not self.drawn[source][pools[-1]]:
                    pools.pop()
                if pools and neighbor not in visited and neighbor not in self.dead_ends:
                    visited.add(neighbor)
                    queue.append([*path, (pools[-1], neighbor)])
                    if self.unmet[neighbor] > 0:
                        return queue[-1]
        self.dead_ends |= visited
        return None
