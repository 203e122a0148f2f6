"""Numeric feature matrices and categorical encodings of the applications for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from tallyloom.functions.names import quote_all
from tallyloom.operators.cleaning import (
    fill_null,
    select_column_names,
    sentinel_to_null,
)
from tallyloom.operators.encoding import (
    CategoryEncoding,
    binary_vocabulary,
    label_codes,
)
from tallyloom.operators.reshape import unpivot_columns, union_with_source
from tallyloom.plans.risk.applications import (
    APPLICANT_KEYS,
    NUMERIC_SENTINELS,
    read_application_splits,
)
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import APPLICANT_ID, SPLIT, TARGET
from tallyloom.sources.tables import InputDirs


def numeric_feature_matrix(
    spark: SparkSession, input_dir: InputDirs, fill: float = 0.0
) -> DataFrame:
    """Return the numeric features as doubles with nulls imputed, for models that do not support missing values."""
    combined_df = sentinel_to_null(
        union_with_source(read_application_splits(spark, input_dir), SPLIT),
        NUMERIC_SENTINELS,
    )
    feature_columns = select_column_names(
        combined_df, NumericType, [APPLICANT_ID, TARGET]
    )
    imputed_df = fill_null(combined_df, feature_columns, fill, count_as="n_filled")
    return imputed_df.selectExpr(
        *APPLICANT_KEYS, f"{TARGET} AS label", "n_filled", *quote_all(feature_columns)
    )


def label_encode_binary(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the string columns that are binary in the training set as 0/1 in both splits.

    Writes the encoded ``train`` and ``test`` tables, and returns one row per applicant and encoded column.
    """
    splits = read_application_splits(spark, input_dir)
    vocabulary = binary_vocabulary(
        splits["train"], select_column_names(splits["train"], StringType)
    )
    encoded_splits = {
        split: label_codes(df, vocabulary) for split, df in splits.items()
    }
    stored_splits = Outputs(spark, output_dir).store_all(encoded_splits)
    codes_df = unpivot_columns(
        union_with_source(stored_splits, SPLIT), APPLICANT_KEYS, list(vocabulary), "int"
    )
    return codes_df.selectExpr(*APPLICANT_KEYS, "column_name", "cell AS code")


def one_hot_encode(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the string columns with more than two values, using a vocabulary fitted on the training set.

    Writes feature indices and names to ``vocabulary``. ``train`` and ``test`` store only the indices of each row's
    active features, so columns of any cardinality are supported. Returns the active features.
    """
    outputs = Outputs(spark, output_dir)
    splits = read_application_splits(spark, input_dir)
    encoding = CategoryEncoding.fit(
        splits["train"], select_column_names(splits["train"], StringType)
    )
    encoded_splits = {split: encoding.sparse_flags(df) for split, df in splits.items()}
    outputs.store_all({**encoded_splits, "vocabulary": encoding.flag_table()})
    return encoding.set_flags(union_with_source(splits, SPLIT), APPLICANT_KEYS)
