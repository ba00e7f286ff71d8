"""SQL expression builders for the arithmetic of fitted models.

Weights and centres are inlined as literals in native expressions, which Spark compiles into the
scan stage. Expressions are built as strings because a model has hundreds of terms and each
``Column`` operator requires a JVM call.
"""

from collections.abc import Iterable, Sequence

# Longer expressions are slow to compile, so larger models do the same arithmetic on Arrow batches.
MAX_TERMS = 2_048


def number(value: float) -> str:
    return f"({float(value)!r}D)"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def numbers(values: Iterable[float]) -> str:
    return array(map(number, values))


def elements(column: str, length: int) -> list[str]:
    return [f"{column}[{i}]" for i in range(length)]


def total(terms: Sequence[str]) -> str:
    """Build the sum of ``terms`` as a balanced tree to keep the expression depth logarithmic."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def dot(values: Sequence[str], weights: Iterable[float]) -> str:
    return total(
        [f"{value} * {number(weight)}" for value, weight in zip(values, weights)]
    )


def offsets(values: Sequence[str], origin: Iterable[float]) -> list[str]:
    return [
        f"({value} - {number(coordinate)})" for value, coordinate in zip(values, origin)
    ]


def squared_norm(values: Sequence[str]) -> str:
    return total([f"pow({value}, 2)" for value in values])


def squared_distance(values: Sequence[str], center: Iterable[float]) -> str:
    return squared_norm(offsets(values, center))
