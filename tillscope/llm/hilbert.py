"""Compute the Hilbert curve index of a grid cell as a column expression."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    floor,
    getbit,
    lit,
    sequence,
    struct,
    transform,
    when,
)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a grid cell. Consecutive indices are always adjacent cells.

    Each coordinate ranges from 0 to `2**bits - 1`. This implements Skilling's transform
    ("Programming the Hilbert curve", 2004) as a single fold over the coordinate bits, most
    significant first: each step emits one bit of the index, then inverts or swaps the lower bits.
    """
    num_axes = len(coordinates)

    def process_bit(state: Column, step: Column) -> Column:
        level = bits - 1 - floor(step / num_axes).cast("int")
        axis = step % num_axes
        point, index = state["point"], state["index"]
        bit = getbit(point[axis], level)
        low_mask = call_function("shiftleft", lit(1), level) - 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def transform_coordinate(value: Column, i: Column) -> Column:
            return (
                when((bit == 1) & (i == 0), value.bitwiseXOR(low_mask))
                .when(
                    (bit == 0) & ((i == 0) | (i == axis)), value.bitwiseXOR(swap_mask)
                )
                .otherwise(value)
            )

        return struct(
            transform(point, transform_coordinate).alias("point"),
            (2 * index + (index + bit) % 2).alias("index"),
        )

    point = array(*coordinates).cast("array<int>")
    initial_state = struct(point.alias("point"), lit(0).cast("long").alias("index"))
    steps = sequence(lit(0), lit(num_axes * bits - 1))
    return aggregate(steps, initial_state, process_bit, lambda state: state["index"])
