"""Lookups in sorted lists of constants. Expression tree size is independent of list length."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single JSON literal.

    Passing the list to `F.lit` would cost one expression and one JVM call per element.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def get_range_index(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the boundaries <= `value` using binary search. `boundaries` must be sorted ascending."""
    boundary_array = array_literal(boundaries, element_type)
    strides = array_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
