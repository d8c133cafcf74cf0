"""Linear assignment solver for small cost matrices."""

import numpy as np


def min_cost_assignment(costs: np.ndarray) -> list[int]:
    """Assign a distinct column to each row at minimum total cost. Requires at least as many columns as rows.

    Rows are added one at a time along the shortest augmenting path: the cheapest sequence of
    reassignments that ends at an unassigned column.
    """
    row_by_column: dict[int, int] = {}
    for row in range(len(costs)):
        distances = costs[row].astype(float)
        predecessors = np.full(costs.shape[1], -1)
        improved = True
        while improved:
            improved = False
            for column, assigned_row in row_by_column.items():
                new_distances = distances[column] + (
                    costs[assigned_row] - costs[assigned_row, column]
                )
                is_shorter = new_distances < distances - 1e-12
                distances[is_shorter], predecessors[is_shorter] = (
                    new_distances[is_shorter],
                    column,
                )
                improved |= is_shorter.any()
        column = min(
            (j for j in range(costs.shape[1]) if j not in row_by_column),
            key=distances.__getitem__,
        )
        while column >= 0:
            row_by_column[column] = row_by_column.get(int(predecessors[column]), row)
            column = int(predecessors[column])
    return sorted(row_by_column, key=row_by_column.get)
