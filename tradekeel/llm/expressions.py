"""Built-in expressions over texts and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body's loops use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches of a pattern that don't overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    return find_matches(text, WORD_PATTERN)


def total(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by an associative operation such as a sum.

    The reach doubles with every pass. Appending to an array instead would take quadratic time.
    """

    def widen(partial: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            partial,
            lambda own, at: F.when(
                at >= reach, combine(partial[at - reach], own)
            ).otherwise(own),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(passes, array, widen)

    return let(values, scan)
