"""Parameter grids represented as ``array<struct<param, choices>>``.

Candidates are a grid's combinations, indexed from 0 with the last axis varying fastest. A candidate
index is a mixed-radix number whose digits are the choice indices, so any combination can be decoded
without enumerating the grid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def candidate_count(grid: Column | str) -> Column:
    """Return the product of the axis sizes: 1 for an empty grid, 0 if any axis has no choices."""
    return F.aggregate(
        grid,
        F.lit(1).cast("long"),
        lambda acc, axis: acc * F.zeroifnull(F.array_size(axis["choices"])),
    )


def candidate_choices(grid: Column, candidate_index: Column) -> Column:
    """Decode an in-range candidate index into one ``struct<choice_index, param, setting>`` per axis."""

    def decode_choice(axis: Column, axis_index: Column) -> Column:
        stride = candidate_count(F.slice(grid, axis_index + 2, F.array_size(grid)))
        choice_index = (
            F.call_function("div", candidate_index, stride)
            % F.array_size(axis["choices"])
        ).cast("int")
        return F.struct(
            choice_index.alias("choice_index"),
            axis["param"].alias("param"),
            F.get(axis["choices"], choice_index).alias("setting"),
        )

    return F.transform(grid, decode_choice)
