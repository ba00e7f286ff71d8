"""Bounded edit distance, and cheap tests that rule it out, as built-in expressions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitgauge.llm.documents import let

# An edit destroys up to two pairs of neighbouring characters and makes up to two.
PARITY_BITS_PER_EDIT = 4


def bounded_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """The Levenshtein distance in code points, or ``max_edits + 1`` if it is larger."""

    def from_first_difference(ends: Column) -> Column:
        return _banded_edit_distance(
            strip_common_affixes(one, ends),
            strip_common_affixes(other, ends),
            max_edits,
        )

    shorter = F.least(F.length(one), F.length(other))
    ends = common_affix_lengths(
        (one, other), (F.reverse(one), F.reverse(other)), shorter
    )
    in_band = F.abs(F.length(one) - F.length(other)) <= max_edits
    return F.least(
        F.when(in_band, let(ends, from_first_difference)), F.lit(max_edits + 1)
    )


def common_affix_lengths(
    forwards: tuple[Column, Column], backwards: tuple[Column, Column], most: Column
) -> Column:
    """The lengths of the pairs' common prefixes, ``head`` and ``tail``; ``most`` in all."""

    def with_tail(head: Column) -> Column:
        return F.struct(
            head.alias("head"),
            _common_prefix_length(*backwards, most - head).alias("tail"),
        )

    return let(_common_prefix_length(*forwards, most), with_tail)


def strip_common_affixes(text: Column, ends: Column) -> Column:
    """``text`` without its ``shared_ends``, which leaves the distances among the sharers alone."""
    return F.substring(text, ends.head + 1, F.length(text) - ends.head - ends.tail)


def bigram_parity(text: Column) -> Column:
    """64 bits, each the parity of a class of pairs of neighbouring characters."""

    def parity(letters: Column) -> Column:
        hashes = F.transform(
            letters, lambda letter, i: F.hash(letter, F.get(letters, i + 1))
        )
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda bits, pair: bits.bitwiseXOR(F.call_function("shiftleft", one, pair)),
        )

    return let(_split_chars(text), parity)


def _common_prefix_length(one: Column, other: Column, most: Column) -> Column:
    """The length of the common prefix, by binary search."""

    def search(given: Column) -> Column:
        def extend(n: Column, step: Column) -> Column:
            agree = F.left(given.one, n + step) == F.left(given.other, n + step)
            return F.when((step <= given.most - n) & agree, n + step).otherwise(n)

        steps = F.expr(
            f"array({', '.join(str(1 << bit) for bit in reversed(range(31)))})"
        )
        return F.aggregate(steps, F.lit(0), extend)

    return let(
        F.struct(one.alias("one"), other.alias("other"), most.alias("most")), search
    )


def _banded_edit_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """The distance within a diagonal band, whose cells are the bits of one integer.

    See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
    In the column of ``text[j]``, bit ``k`` stands for ``pattern[j + k - max_edits]``. ``up`` and
    ``down`` mark the cells that are one more or one less than the cell above. The distance is
    followed along the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    band = (1 << width) - 1
    above_first_row = (1 << max_edits) - 1

    def state(up: Column, down: Column, distance: Column) -> Column:
        up, down = (bits.cast("long").bitwiseAND(band) for bits in (up, down))
        return F.struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def scan(given: Column) -> Column:
        surplus = F.size(given.pattern) - F.size(given.text)

        def matches(letter: Column, j: Column) -> Column:
            rows = (F.get(given.pattern, j + (k - max_edits)) for k in range(width))
            bits = (
                F.when(row == letter, 1 << k).otherwise(0) for k, row in enumerate(rows)
            )
            return reduce(Column.bitwiseOR, bits)

        def advance(old: Column, equal: Column) -> Column:
            def next_column(level: Column) -> Column:
                grows = old.down.bitwiseOR(F.bitwise_not(level.bitwiseOR(old.up)))
                shrinks = level.bitwiseAND(old.up)
                below = F.shiftright(level, 1)
                up = shrinks.bitwiseOR(F.bitwise_not(below.bitwiseOR(grows)))
                step = 1 - F.bit_get(level, surplus + max_edits)
                return state(up, below.bitwiseAND(grows), old.distance + step)

            carried = (equal.bitwiseAND(old.up) + old.up).bitwiseXOR(old.up)
            level = carried.bitwiseOR(equal).bitwiseOR(old.down).bitwiseAND(band)
            return F.when(old.distance > max_edits, old).otherwise(
                let(level, next_column)
            )

        first = state(F.lit(~above_first_row), F.lit(above_first_row), F.abs(surplus))
        return F.aggregate(F.transform(given.text, matches), first, advance).distance

    return let(
        F.struct(
            _split_chars(pattern).alias("pattern"), _split_chars(text).alias("text")
        ),
        scan,
    )


def _split_chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")
