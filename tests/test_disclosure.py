"""Test cell suppression against a linear reconstruction attack on many small random tables."""

from collections import defaultdict
from itertools import product

import numpy as np

from scoreloom.privacy.disclosure import (
    FOLDS,
    get_rollup_cells,
    decide_overall_release,
    decide_school_release,
)

MIN_CELL_SIZE = 10
FINEST_CELLS = [(0, *values) for values in product((1, 2), (1, 2, 3))]
CELLS = sorted({cell for leaf in FINEST_CELLS for cell in get_rollup_cells(leaf)})
MEMBERSHIP_MATRIX = np.array(
    [[cell in get_rollup_cells(leaf) for leaf in FINEST_CELLS] for cell in CELLS], int
)


def count_recoverable_cells(sizes: np.ndarray, guard_overall: bool) -> int:
    """Apply suppression and count the small cells recoverable from the released cells.

    `sizes` has one row per school and one column per finest-grain cell.
    """
    release_mask = []
    suppressed_totals = defaultdict(int)
    linked_cells = defaultdict(list)
    for school, row in enumerate(sizes.tolist()):
        finest_sizes = dict(zip(FINEST_CELLS, row, strict=True))
        for cell, size, is_released, linked_cell in decide_school_release(
            finest_sizes, MIN_CELL_SIZE
        ):
            release_mask.append(is_released)
            suppressed_totals[cell] += 0 if is_released else size
            linked_cells[cell] += (
                [] if linked_cell is None else [(school % FOLDS, linked_cell)]
            )
    totals = dict(zip(CELLS, MEMBERSHIP_MATRIX @ sizes.sum(axis=0), strict=True))
    safe_cells = decide_overall_release(
        [(c, totals[c], suppressed_totals[c], linked_cells[c]) for c in CELLS],
        MIN_CELL_SIZE,
    )
    release_mask += [
        cell in safe_cells if guard_overall else totals[cell] >= MIN_CELL_SIZE
        for cell in CELLS
    ]

    rollup_matrix = np.kron(
        np.vstack([np.eye(len(sizes)), np.ones(len(sizes))]), MEMBERSHIP_MATRIX
    )
    small_cell_rows = rollup_matrix[rollup_matrix @ sizes.ravel() < MIN_CELL_SIZE]
    released_rows = rollup_matrix * np.array(release_mask)[:, None]
    residuals = (
        small_cell_rows
        - small_cell_rows @ np.linalg.pinv(released_rows, 1e-9) @ released_rows
    )
    return int((np.abs(residuals).max(axis=1) < 1e-6).sum())


def test_small_cells_are_recoverable_only_without_overall_release_check():
    rng = np.random.default_rng(5)
    size_pools = [[2, 9, 11, 15, 20, 30, 40], [1, 1, 1, 1, 2, 12], [3, 6, 9, 12]]
    tables = [
        rng.choice(pool, (1 + n % 9, 6)) for n in range(150) for pool in size_pools
    ]
    assert not any(
        count_recoverable_cells(sizes, guard_overall=True) for sizes in tables
    )
    assert any(count_recoverable_cells(sizes, guard_overall=False) for sizes in tables)
