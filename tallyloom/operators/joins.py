"""Feature joins: validated one-to-one joins and skew-resistant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    first,
    format_string,
    lit,
    raise_error,
    rank,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, NumericType

from tallyloom.functions.names import alias_expressions, double_array, quote, quote_all
from tallyloom.operators.cleaning import select_column_names
from tallyloom.operators.reshape import union_with_source, union_all
from tallyloom.operators.skew import find_hot_keys
from tallyloom.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES_SETTING = "spark.tallyloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """Raised when a join key that must be unique has duplicates. ``sides`` lists the affected join sides."""

    def __init__(self, sides: Sequence[str], keys: Sequence[str]):
        super().__init__(
            f"Not a one-to-one join: {', '.join(keys)} repeats on the {' and '.join(sides)} side"
        )
        self.sides = list(sides)


def attach(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    suffixes: Sequence[str] = ("_x", "_y"),
) -> DataFrame:
    """Join two tables that both grow with the data, adding ``suffixes`` to overlapping non-key columns.

    Always uses a sort-merge join. Spark's size estimate for a few columns of a well-compressed or
    exploded table can be orders of magnitude too low, which would trigger a broadcast join.
    """
    overlapping_cols = set(left.columns).intersection(right.columns).difference(keys)
    if overlapping_cols:
        left = left.withColumnsRenamed(
            {column: column + suffixes[0] for column in overlapping_cols}
        )
        right = right.withColumnsRenamed(
            {column: column + suffixes[1] for column in overlapping_cols}
        )
    return left.join(right.hint("merge"), list(keys), how)


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: Sequence[str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join after eagerly validating that neither side has duplicate keys, including unmatched ones."""
    quoted_keys = quote_all(keys)
    keys_df = union_with_source(
        {"left": left.select(*quoted_keys), "right": right.select(*quoted_keys)},
        "_side",
    )
    duplicates_df = (
        keys_df.groupBy("_side", *quoted_keys)
        .agg(count("*").alias("_rows"))
        .where("_rows > 1")
    )
    if sides := duplicates_df.agg(collect_set("_side")).first()[0]:
        raise DuplicateKeyError(sorted(sides), keys)
    return attach(left, right, keys, suffixes=suffixes)


def join_feature_tables(
    entities_df: DataFrame,
    feature_tables: Mapping[str, DataFrame],
    key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join any number of named feature tables to an entity table, with one sort and at most one shuffle.

    The job that reads the result fails if ``key`` is duplicated in a feature table, matched or not, or in the
    entity table inside a ``within`` group. Unlike ``join_one_to_one``, validation needs no separate pass, so
    expensive features are computed once: all inputs are unioned, and a window over each key's few rows both
    counts them and copies their features to the entity row.

    No shuffle is needed if all inputs are co-partitioned by ``key``, as roll-ups and bucketed tables are.
    """
    packed_entities_df, output_exprs = _pack_columns(entities_df, key, "_own", within)
    union_df = packed_entities_df.withColumn("_is_own", lit(True))
    table_aliases = {f"_side{i}": name for i, name in enumerate(feature_tables)}
    for alias, name in table_aliases.items():
        packed_df, feature_exprs = _pack_columns(
            feature_tables[name].where(f"{quote(key)} IS NOT NULL"), key, alias
        )
        if overlapping_cols := sorted(
            set(feature_exprs).intersection(output_exprs) - {key}
        ):
            raise ValueError(
                f"The features of {name} repeat the columns {', '.join(overlapping_cols)}"
            )
        union_df = union_all([union_df, packed_df])
        output_exprs = output_exprs | feature_exprs

    ordered_window = Window.partitionBy("_key").orderBy("_is_own", *quote_all(within))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicate_source = when(
        col("_is_own")
        & (row_number().over(ordered_window) > rank().over(ordered_window)),
        "entity table",
    )
    for alias, name in table_aliases.items():
        duplicate_source = duplicate_source.when(
            count(alias).over(full_window) > 1, f"features of {name}"
        )
    feature_structs = [
        first(alias, ignorenulls=True).over(full_window).alias(alias)
        for alias in table_aliases
    ]
    joined_df = union_df.select(
        "_key", "_own", "_is_own", duplicate_source.alias("_offender"), *feature_structs
    )

    duplicate_error = raise_error(
        format_string(
            "Not a one-to-one join: %s repeats in the %s", "_key", "_offender"
        )
    )
    validated_df = joined_df.where(
        when(col("_offender").isNotNull(), duplicate_error).otherwise(col("_is_own"))
    )
    return validated_df.selectExpr(*alias_expressions(output_exprs))


def _pack_columns(
    df: DataFrame, key: str, struct_col: str, keep_cols: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Pack ``df`` into ``_key``, ``keep_cols`` and one struct, and return it with the SQL to unpack each column.

    Double columns are packed into one array to avoid code generation for hundreds of fields at every step. The key is
    renamed because a union does not recognise a table's bucketing under the original column name.
    """
    double_cols = select_column_names(df, DoubleType, [key])
    other_cols = select_column_names(df, exclude={key, *double_cols})
    unpack_exprs = {
        key: "_key",
        **{column: f"{struct_col}.{quote(column)}" for column in other_cols},
    }
    unpack_exprs |= {
        column: f"{struct_col}._doubles[{i}]" for i, column in enumerate(double_cols)
    }
    fields = ", ".join(
        [*quote_all(other_cols), f"{double_array(double_cols)} AS _doubles"]
    )
    packed_df = df.selectExpr(
        f"{quote(key)} AS _key",
        *quote_all(keep_cols),
        f"struct({fields}) AS {struct_col}",
    )
    return packed_df, {column: unpack_exprs[column] for column in df.columns}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Left-, semi- or inner-join ``df`` to a lookup of any size, salting hot keys across all shuffle partitions.

    Only the hot keys' lookup rows are replicated. Both sides must have the same key types. ``sizes_from`` is a
    cheaper DataFrame with the same keys as ``df``, used to detect hot keys. The 10,000 hottest keys are
    salted, so no other key holds more than 1/10,000 of the rows.
    """
    hot_keys = (
        None
        if df.isStreaming
        else find_hot_keys(df if sizes_from is None else sizes_from, keys)
    )
    if hot_keys is None:
        return attach(df, lookup_df, keys, how)
    is_hot = hot_keys.condition
    n_salts = get_shuffle_partitions(df.sparkSession)
    # Salt by input partition id: it is stable across task retries and can separate even exact duplicate rows.
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return attach(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class LookupTable:
    """A materialized, usually small lookup table, and whether its measured size allows broadcasting."""

    frame: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and estimate its size in bytes."""
        materialized_df = materialize(df)
        variable_width_cols = [
            f.name
            for f in materialized_df.schema
            if not isinstance(f.dataType, NumericType | BooleanType)
        ]
        row_size_exprs = [f"{8 * (len(materialized_df.columns) + 1)}L"]
        row_size_exprs += [
            f"coalesce(octet_length(string({quote(column)})), 0)"
            for column in variable_width_cols
        ]
        n_bytes = materialized_df.selectExpr(
            f"coalesce(sum({' + '.join(row_size_exprs)}), 0)"
        ).first()[0]
        return cls.sized(materialized_df, n_bytes)

    @classmethod
    def sized(cls, materialized_df: DataFrame, n_bytes: int) -> LookupTable:
        """Wrap an already materialized table of known size."""
        max_bytes = materialized_df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
        return cls(materialized_df, n_bytes <= int(max_bytes))

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        sizes_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table to ``df``, using a broadcast join if it is small and ``salted_join`` otherwise."""
        if self.is_small:
            return df.join(broadcast(self.frame), list(keys), how)
        return salted_join(df, self.frame, keys, how, sizes_from)
