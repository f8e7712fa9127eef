"""Steps over the elements of an array whose cost doesn't grow with the square of its length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # states that are copied while one is added


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Array of step(state, element) for each element, where state is the result for the element before, or start.

    States should be numbers: each step copies those gathered so far. So they are gathered in blocks, each begun with the
    last state of the block before. Elements are looked up by place, since to cut a part out of an array takes as long as the array.
    """
    def states(xs: Column) -> Column:
        n = F.size(xs)

        def block(last: Column, first: Column) -> Column:
            return F.aggregate(F.sequence(first, F.least(first + BLOCK - 1, n)), F.array(last), lambda out, i: F.concat(
                out, F.array(step(F.element_at(out, -1), F.element_at(xs, i)))))

        blocks = F.aggregate(F.sequence(F.lit(1), n, F.lit(BLOCK)), F.array(F.array(start)), lambda done, first: F.concat(
            done, F.array(block(F.element_at(F.element_at(done, -1), -1), first))))
        return (F.when(n == 0, F.slice(F.array(start), 1, 0)).when(n <= BLOCK, F.slice(block(start, F.lit(1)), 2, BLOCK))
                .otherwise(F.flatten(F.transform(blocks, lambda b: F.slice(b, 2, BLOCK)))))

    return F.transform(F.array(items), states)[0]  # as a lambda's variable the array is computed once, not for each block
