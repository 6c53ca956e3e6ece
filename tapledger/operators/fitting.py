"""Iterative proportional fitting of a sparse matrix to row and column totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.workspace import materialize

SWEEPS_PER_CHECKPOINT = 10


def fit_margins(
    cells: DataFrame, value_col: str, target_cols: dict[str, str], num_sweeps: int
) -> DataFrame:
    """Scale the positive values in ``value_col`` towards the target marginal totals.

    ``target_cols`` maps each key column to the column holding its target total. Each sweep rescales
    the cells to those totals, one key column at a time. A key's cells form one row or column of the
    matrix, so window partition size is bounded by the cardinality of the other dimension.
    """
    scaling_exprs = [
        F.expr(
            f"{value_col} * {target_col} / sum({value_col}) OVER (PARTITION BY {key})"
        )
        for key, target_col in target_cols.items()
    ]
    for sweep in range(num_sweeps):
        if sweep % SWEEPS_PER_CHECKPOINT == 0:
            cells = materialize(cells)
        for scaling_expr in scaling_exprs:
            cells = cells.withColumn(value_col, scaling_expr)
    return cells
