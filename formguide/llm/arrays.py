"""Array expressions for processing long texts in linear time without leaving the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 128


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it for each reference in a lambda."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters and projections."""
    return F.explode(F.array(value))


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so sums are computed in small chunks and then offset by the preceding total.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_indices = indices(F.ceil(F.size(values) / _CHUNK_SIZE).cast("int"))
        return F.transform(
            chunk_indices, lambda i: F.slice(values, i * _CHUNK_SIZE + 1, _CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        return bind(
            scan(F.transform(chunks, total), F.lit(0)),
            lambda offsets: F.flatten(
                F.transform(
                    chunks,
                    lambda chunk, i: F.slice(
                        scan(chunk, F.get(offsets, i)), 2, _CHUNK_SIZE
                    ),
                )
            ),
        )

    return bind(bind(numbers, split_into_chunks), scan_chunks)
