"""SQL expressions for the summary statistics used in features.

Each statistic has two equivalent forms: an aggregate over a group of any size, and an expression over
a bounded group collected into an array. Nulls are ignored. With no values, the sum is 0 and the others
are null. ``var`` and ``std`` are sample statistics. ``skew`` is bias-corrected for the sample size, while
``skew_pop`` and the excess kurtosis ``kurt`` are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from tallyloom.functions.names import quote
from tallyloom.functions.scalar import array_sum, sorted_quantile

QUARTILES = (0.25, 0.5, 0.75)


def _bias_corrected_skew(n: str, population_skew: str) -> str:
    return f"IF({n} < 3, NULL, coalesce({population_skew}, 0) * sqrt({n} * ({n} - 1D)) / ({n} - 2))"


# These support partial aggregation, so groups are reduced before the shuffle. Constant groups are detected by
# comparing min and max, because rounding errors in merged moments can leave their variance slightly above 0.
_POPULATION_SKEW = "IF(min({x}) < max({x}), skewness({x}), NULL)"
MERGEABLE_STATISTICS = {
    "size": "count(1)",
    "count": "count({x})",
    "nunique": "count(DISTINCT {x})",
    "sum": "coalesce(sum({x}), 0)",
    "mean": "avg({x})",
    "min": "min({x})",
    "max": "max({x})",
    "var": "var_samp({x})",
    "std": "stddev_samp({x})",
    "skew": _bias_corrected_skew("count({x})", _POPULATION_SKEW),
    "skew_pop": _POPULATION_SKEW,
    "kurt": "IF(min({x}) < max({x}), kurtosis({x}), NULL)",
}

# These are derived from ``{x}_quartiles``, the array of a group's three exact quartiles.
QUARTILE_STATISTICS = {
    "median": "{x}_quartiles[1]",
    "iqr": "{x}_quartiles[2] - {x}_quartiles[0]",
}

# Intermediate expressions for an array ``{x}``; each stage depends on the previous one. Values are shifted by
# the first non-null element before mean-centering, to avoid losing precision when they are nearly equal.
ARRAY_INTERMEDIATE_EXPRS = (
    {
        "{x}_known": "array_compact({x})",
        # Compute the size outside the lambda; inside it, Spark would re-extract the whole array for every element.
        "{x}_drift": array_sum(
            "zip_with({x}, sequence(1 - size({x}), size({x}) - 1, 2), (v, w) -> v * double(w))"
        ),
    },
    {
        "{x}_n": "size({x}_known)",
        "{x}_sum": "aggregate({x}_known, {zero}, (total, v) -> total + v)",
        "{x}_sorted": "CAST(sort_array({x}_known) AS ARRAY<DOUBLE>)",
        "{x}_deviations": """aggregate({x}_known, 0D, (total, v) -> total + (double(v) - {x}_known[0]),
            total -> transform({x}_known, v -> double(v) - {x}_known[0] - total / size({x}_known)))""",
    },
    {
        "{x}_m2": array_sum("{x}_deviations", "v * v"),
        "{x}_m3": array_sum("{x}_deviations", "v * v * v"),
        "{x}_m4": array_sum("{x}_deviations", "v * v * v * v"),
        "{x}_quartiles": f"array({', '.join(sorted_quantile('{x}_sorted', quantile) for quantile in QUARTILES)})",
    },
)
_ARRAY_SKEW = "try_divide(sqrt({x}_n) * {x}_m3, {x}_m2 * sqrt({x}_m2))"
ARRAY_STATISTICS = {
    "size": "bigint(size({x}))",
    "count": "bigint({x}_n)",
    "nunique": "bigint(size(array_distinct({x}_known)))",
    "sum": "{x}_sum",
    "mean": "try_divide({x}_sum, {x}_n)",
    "min": "array_min({x})",
    "max": "array_max({x})",
    "var": "IF({x}_n > 1, {x}_m2 / ({x}_n - 1), NULL)",
    "std": "IF({x}_n > 1, sqrt({x}_m2 / ({x}_n - 1)), NULL)",
    "skew": _bias_corrected_skew("{x}_n", _ARRAY_SKEW),
    "skew_pop": _ARRAY_SKEW,
    "kurt": "try_divide({x}_n * {x}_m4, {x}_m2 * {x}_m2) - 3",
    **QUARTILE_STATISTICS,
    # Least-squares slope against the array index: 0 for a single value, and null if any value is null.
    "trend": "6 * {x}_drift / greatest(pow(size({x}), 3) - size({x}), 1)",
}


class FeatureSpec(NamedTuple):
    """Specification of an output column ``name``, computed as statistic ``stat`` of the input ``column``.

    A ``strict`` feature is null if any value in the group is null.
    """

    name: str
    stat: str
    column: str
    strict: bool = False

    @property
    def needs_quartiles(self) -> bool:
        """Whether the statistic requires the group's exact quartiles."""
        return self.stat in QUARTILE_STATISTICS

    def aggregate(self) -> str:
        """Build the feature as a mergeable aggregate expression."""
        x = quote(self.column)
        return self._expression(
            MERGEABLE_STATISTICS, x, complete=f"count({x}) = count(1)"
        )

    def of_array(self, x: str) -> str:
        """Build the feature from array column ``x``. ``ARRAY_INTERMEDIATE_EXPRS`` must be applied first."""
        return self._expression(ARRAY_STATISTICS, x, complete=f"{x}_n = size({x})")

    def of_quartiles(self, x: str) -> str:
        """Build the feature from ``{x}_quartiles`` and ``{x}_complete``, which is true if the group has no nulls."""
        return self._expression(QUARTILE_STATISTICS, x, complete=f"{x}_complete")

    def _expression(self, templates: Mapping[str, str], x: str, complete: str) -> str:
        if self.stat not in templates:
            raise ValueError(
                f"{self.name}: {self.stat!r} is not one of {', '.join(templates)}"
            )
        expression = templates[self.stat].format(x=x)
        return f"IF({complete}, {expression}, NULL)" if self.strict else expression


def build_feature_specs(
    stats: Iterable[str], columns: Sequence[str], name: str = "{stat}_{column}"
) -> list[FeatureSpec]:
    """Build a spec for each combination of statistic and column, named using the ``name`` template."""
    return [
        FeatureSpec(name.format(stat=stat, column=column), stat, column)
        for stat in stats
        for column in columns
    ]
