"""Small Column helpers shared by the text operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    when,
)

from tallyloom.functions.names import quote

SCAN_STRIDES = (64**2, 64, 1)


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots."""
    return col(quote(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    # Aggregating an empty array binds the value like ``transform`` would, but without copying the result.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def scan_array(
    items: Column,
    initial_state: Column,
    step: Callable[[Column, Column], Column],
    emit: Callable[[Column, Column], Column],
    outputs_type: str,
) -> Column:
    """Fold ``step`` over an array, returning a struct of the final ``state`` and the concatenated ``outputs``.

    ``emit`` produces the outputs for each item from the updated state and that item. Spark copies the whole
    accumulator at every step, so the fold is nested and each level concatenates only a few chunks.
    """

    def init_accumulator(state: Column) -> Column:
        return named_struct(state=state, outputs=array().cast(outputs_type))

    def fold(
        state: Column, start: Column, end: Column, strides: tuple[int, ...]
    ) -> Column:
        if not strides:
            item = items[start]
            return let(
                step(state, item),
                lambda updated: named_struct(
                    state=updated, outputs=emit(updated, item)
                ),
            )

        def fold_chunk(acc: Column, offset: Column) -> Column:
            def merge(chunk: Column) -> Column:
                return named_struct(
                    state=chunk["state"],
                    outputs=concat(acc["outputs"], chunk["outputs"]),
                )

            return let(
                fold(
                    acc["state"], offset, least(offset + strides[0], end), strides[1:]
                ),
                merge,
            )

        return aggregate(
            sequence(start, end - 1, lit(strides[0])),
            init_accumulator(state),
            fold_chunk,
        )

    return when(
        size(items) > 0, fold(initial_state, lit(0), size(items), SCAN_STRIDES)
    ).otherwise(init_accumulator(initial_state))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)
