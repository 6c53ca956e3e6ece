"""Array expressions that run in time linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a column into a lambda, where it would be re-evaluated for every
    element. A lambda's own argument is never inlined.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_indices(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(items, lambda _, index: index)


def runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into subarrays wherever ``is_boundary(previous, current)`` is true."""

    def split_runs(array: Column) -> Column:
        run_starts = F.filter(
            array_indices(array),
            lambda i: (i == 0) | is_boundary(F.get(array, i - 1), array[i]),
        )
        return let(
            F.concat(run_starts, F.array(F.size(array))),
            lambda bounds: F.transform(
                F.slice(bounds, 1, F.size(bounds) - 1),
                lambda start, i: F.slice(array, start + 1, bounds[i + 1] - start),
            ),
        )

    return let(items, split_runs)
