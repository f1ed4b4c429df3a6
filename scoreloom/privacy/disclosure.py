"""Statistical disclosure control: decide which aggregates of a table can be published together.

A cell key is (summed_over, *values), with 0 for each rolled-up dimension. Every cell is a sum of
leaf cells, and an attacker can derive exactly the linear combinations of the published sums.
Sparse Gaussian elimination in exact arithmetic tracks these for any number of cells.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable, Iterator, Mapping

from pyspark import cloudpickle

# Serialise this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CellKey = tuple[int, ...]

# Sentinel for "not in this school" among the cells a student could move to undetected.
OUTSIDE_CELL: CellKey = ()
# Schools are hashed into folds, and each must be protected by schools in the other folds.
FOLDS = 8

_PRIME = 2**61 - 1


class DisclosureAuditor:
    """Track the undisclosed part of each sum as a linear combination of unknown leaf cells.

    A sensitive sum counts as protected only through unknown cells outside `fragile_cells`, and no
    combination of fragile cells alone may be disclosed.
    """

    def __init__(
        self,
        sums: Mapping[Hashable, Iterable[CellKey]],
        sensitive_sums: set[Hashable],
        fragile_cells: Collection[CellKey] = (),
    ):
        self._unknown = {
            sum_key: dict.fromkeys(leaves, 1) for sum_key, leaves in sums.items()
        }
        self._secrets = sensitive_sums
        self._fragile = fragile_cells
        self._holders = defaultdict(set)
        for sum_key, leaves in self._unknown.items():
            for leaf in leaves:
                self._holders[leaf].add(sum_key)

    def learn_if_safe(self, sum_key: Hashable) -> bool:
        """Mark a sum as known and return True, unless that would disclose a protected value."""
        if row := self._unknown[sum_key]:
            pivot = self._pivot(row)
            at_risk = (
                self._unknown[key] for key in self._holders[pivot] & self._secrets
            )
            if pivot in self._fragile or any(
                self._follows(target, row, pivot) for target in at_risk
            ):
                return False
        self.learn(sum_key)
        return True

    def learn(self, sum_key: Hashable) -> None:
        if not (row := dict(self._unknown[sum_key])):
            return
        pivot = self._pivot(row)
        inverse = pow(row[pivot], -1, _PRIME)
        for target_key in list(self._holders[pivot]):
            target = self._unknown[target_key]
            factor = target[pivot] * inverse
            for leaf, coefficient in row.items():
                if residual := (target.pop(leaf, 0) - factor * coefficient) % _PRIME:
                    target[leaf] = residual
                    self._holders[leaf].add(target_key)
                else:
                    self._holders[leaf].discard(target_key)

    def _pivot(self, row: dict[CellKey, int]) -> CellKey:
        return min(
            row,
            key=lambda leaf: (leaf in self._fragile, len(self._holders[leaf]), leaf),
        )

    def _follows(
        self, target: dict[CellKey, int], row: dict[CellKey, int], pivot: CellKey
    ) -> bool:
        return all(
            (target.get(leaf, 0) * row[pivot] - row.get(leaf, 0) * target[pivot])
            % _PRIME
            == 0
            for leaves in (target, row)
            for leaf in leaves
            if leaf not in self._fragile
        )


class ContingencyTable:
    """Leaf cells, all their rollups, and the sensitive sums among them.

    Cells below the minimum group size are sensitive. So is the sum of a total's small cells when
    their combined size is still below the minimum.
    """

    def __init__(self, leaf_counts: Mapping[CellKey, int], min_size: int):
        self.sums = defaultdict(list)
        self.sizes = Counter()
        pools = defaultdict(list)
        for leaf, size in leaf_counts.items():
            for cell in get_rollup_cells(leaf):
                self.sums[cell].append(leaf)
                self.sizes[cell] += size
        self.secrets = {cell for cell, size in self.sizes.items() if size < min_size}
        for cell in self.secrets:
            for dimension in range(len(cell) - 1):
                pools[_roll_up_key(cell, 1 << dimension), dimension].append(cell)
        for pool_key, cells in pools.items():
            cells = [cell for cell in cells if cell != pool_key[0]]
            if len(cells) > 1 and sum(map(self.sizes.get, cells)) < min_size:
                self.sums[pool_key] = [
                    leaf for cell in cells for leaf in self.sums[cell]
                ]
                self.secrets.add(pool_key)

    def choose_shown(self, auditor: DisclosureAuditor) -> set[CellKey]:
        """Greedily select cells that are safe to publish, coarsest and largest first."""
        candidates = [cell for cell in self.sizes if cell not in self.secrets]
        candidates.sort(
            key=lambda cell: (-cell[0].bit_count(), -self.sizes[cell], cell)
        )
        return set(filter(auditor.learn_if_safe, candidates))


def get_rollup_cells(leaf: CellKey) -> list[CellKey]:
    return [_roll_up_key(leaf, mask) for mask in range(2 ** (len(leaf) - 1))]


def decide_school_release(
    leaf_counts: Mapping[CellKey, int], min_size: int
) -> Iterator[tuple]:
    """Yield (key, size, shown, twin) for each cell, auditing the school in isolation.

    A leaf cell's twin is a representative cell that contributes to the same published cells, so
    moving a student between the two would not change the release.
    """
    table = ContingencyTable(leaf_counts, min_size)
    published = table.choose_shown(DisclosureAuditor(table.sums, table.secrets))
    twins = {frozenset(): OUTSIDE_CELL}
    for cell, size in sorted(table.sizes.items()):
        rollups = frozenset(published.intersection(get_rollup_cells(cell)))
        yield cell, size, cell in published, (
            twins.setdefault(rollups, cell) if cell in leaf_counts else None
        )


def decide_overall_release(cells: Iterable[tuple], min_size: int) -> set[CellKey]:
    """Return the all-school cells that are safe to publish alongside the per-school releases.

    Each input is (key, size, students in suppressed school cells, [(fold, twin)]). Values left
    undetermined by one school's release must stay undetermined, so other schools must be able to
    offset changes to them. This holds among leaf cells that remain connected by twins without that
    school; all other suppressed cells are treated as fragile.
    """
    cells = list(cells)
    table = ContingencyTable(
        {key: size for key, size, _, _ in cells if key[0] == 0}, min_size
    )
    suppressed = {key: count for key, _, count, _ in cells if count}
    table.secrets |= {key for key, count in suppressed.items() if count < min_size}
    unknown_cells = sorted(key for key in suppressed if key[0] == 0)
    if unknown_cells and get_rollup_cells(unknown_cells[0])[-1] in suppressed:
        unknown_cells.append(OUTSIDE_CELL)

    edges = [
        (fold, key, twin)
        for key, _, _, twins in cells
        for fold, twin in twins
        if twin != key
    ]
    fragile_cells = set(unknown_cells) - _find_interchangeable_cells(
        unknown_cells, edges
    )
    sums = {
        sum_key: filter(suppressed.get, leaves)
        for sum_key, leaves in table.sums.items()
    }
    auditor = DisclosureAuditor(
        sums | {"everybody": unknown_cells}, table.secrets, fragile_cells
    )
    for known_key in ("everybody", *sorted(table.sizes.keys() - suppressed.keys())):
        auditor.learn(known_key)
    return table.choose_shown(auditor)


def _roll_up_key(key: CellKey, mask: int) -> CellKey:
    last_index = len(key) - 2
    return (
        key[0] | mask,
        *(0 if mask >> last_index - i & 1 else v for i, v in enumerate(key[1:])),
    )


def _find_interchangeable_cells(
    cells: list[CellKey], edges: list[tuple[int, CellKey, CellKey]]
) -> set[CellKey]:
    """Return the largest set of cells that stay connected when any one fold's edges are removed."""

    def find_component_roots(excluded_fold: int) -> list[CellKey]:
        parent = {cell: cell for cell in cells}

        def find_root(cell: CellKey) -> CellKey:
            while parent[cell] != cell:
                parent[cell] = cell = parent[parent[cell]]
            return cell

        for fold, source, target in edges:
            if fold != excluded_fold:
                parent[find_root(source)] = find_root(target)
        return list(map(find_root, cells))

    equivalence_classes = defaultdict(set)
    for cell, *roots in zip(
        cells, *map(find_component_roots, range(FOLDS)), strict=True
    ):
        equivalence_classes[tuple(roots)].add(cell)
    return max(equivalence_classes.values(), key=len, default=set())
