"""Row-level arithmetic and flag expressions. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from tallyloom.functions.names import quote


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if either is null or the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of the columns, or null if any column is null."""
    return (
        "("
        + " + ".join(
            f"{float(weight)}D * {quote(column)}" for column, weight in weights.items()
        )
        + ")"
    )


def periodic_flags(
    position: str, periods: Iterable[int], offset: int = 0
) -> dict[int, str]:
    """Map each period to a flag that is 1 when ``position + offset`` is a multiple of that period."""
    return {
        period: flag(f"({position} + {offset}) % {period} = 0") for period in periods
    }


def array_sum(values: str, term: str = "v") -> str:
    """Sum ``term`` over each array element ``v`` as a double, returning null if any term is null."""
    return f"aggregate({values}, 0D, (total, v) -> total + {term})"


def sorted_quantile(values: str, quantile: float) -> str:
    """Return the linearly interpolated quantile of a sorted array without nulls, or null if it is empty."""
    index = f"({quantile}D * (size({values}) - 1))"
    low = f"get({values}, int({index}))"
    high = f"get({values}, int(ceil({index})))"
    return f"({low} + ({high} - {low}) * ({index} - floor({index})))"
