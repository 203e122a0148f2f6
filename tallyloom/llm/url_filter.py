"""URL filtering with allow/block rules, falling back to logistic regression on hashed character n-grams.

Inference is one projection of built-in SQL functions with the weights as a literal: no shuffle and no Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyloom.llm.expressions import column, nested_literal, text_of
from tallyloom.runtime import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
MAX_ITERATIONS = 25
# Magnitude of the bias when the training data contains only one class.
MAX_LOG_ODDS = 20.0


class UrlRule(NamedTuple):
    """Applies ``verdict`` (allow or block) to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """Logistic model: the log odds of blocking a URL are ``bias`` plus the weights of its distinct n-gram buckets.

    Weights can be negative, so the surrounding characters can offset a suspicious substring.
    """

    weights: list[float]
    bias: float


def fit_url_model(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    n_buckets: int = 1 << 15,
    l2: float = 0.003,
    max_rows: int = 200_000,
) -> UrlModel:
    """Fit the model on a hash-based sample of at most ``max_rows`` distinct labelled URLs; true or 1 means block.

    Rows with a null URL or label are ignored. If only one class is present the model always predicts it, and if there
    are no rows it allows everything.
    """
    examples = labelled_df.select(
        column(url_col).alias("url"),
        column(label_col).cast("boolean").cast("int").alias("label"),
    )
    sample = materialize(
        examples.dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_rows)
    )
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel([0.0], MAX_LOG_ODDS if max_label else -MAX_LOG_ODDS)
    hashed = sample.select("label", _ngram_hashes(*split_url("url")).alias("ngrams"))
    features = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=n_buckets, binary=True
    ).transform(hashed)
    # Standardisation would leave n-grams that occur in a single URL almost unregularised.
    lr_model = LogisticRegression(
        regParam=l2, standardization=False, maxIter=MAX_ITERATIONS
    ).fit(features)
    return UrlModel(
        lr_model.coefficients.toArray().round(6).tolist(), lr_model.intercept
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` columns.

    The matching rule with the longest combined host and path takes precedence, with ties going to the first listed.
    If no rule matches, a URL is blocked when its probability is at least 0.5. A URL that is null or lacks ``://`` gets
    an empty host and path, so its probability depends only on the bias. Long URLs are not truncated, and duplicate
    rows are classified independently. Empty input returns an empty DataFrame.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is allow or block, not {', '.join(sorted(invalid_verdicts))}"
        )
    host, path = col("host"), col("path")
    rule_name = lit(None).cast("string")
    verdict = when(col("block_probability") >= 0.5, "block").otherwise("allow")
    if sorted_rules := sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        rule_name = coalesce(
            *[
                when(_matches_rule(rule, host, path), rule.host + rule.path)
                for rule in sorted_rules
            ]
        )
        verdict = coalesce(
            *[
                when(_matches_rule(rule, host, path), rule.verdict)
                for rule in sorted_rules
            ],
            verdict,
        )
    return (
        pages.withColumns(dict(zip(("host", "path"), split_url(url_col))))
        .withColumns(
            {
                "rule": rule_name,
                "block_probability": _block_probability(model, host, path),
            }
        )
        .withColumn("verdict", verdict)
    )


def split_url(url_col: str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path up to any ``?`` or ``#``."""
    host, path = (
        regexp_extract(text_of(url_col), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def _matches_rule(rule: UrlRule, host: Column, path: Column) -> Column:
    domain = rule.host.lower()
    return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(rule.path)


def _ngram_hashes(host: Column, path: Column) -> Column:
    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        # A lookahead extracts overlapping n-grams in one pass, whereas substring would rescan the text for each one.
        ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: F.hash(lit(part), ngram))

    url_parts = {"host": host, "path": lower(path)}
    return concat(
        *[
            hash_ngrams(part, text, length)
            for part, text in url_parts.items()
            for length in NGRAM_LENGTHS
        ]
    )


def _block_probability(model: UrlModel, host: Column, path: Column) -> Column:
    # Matches the bucket that HashingTF assigns to an integer term.
    buckets = transform(
        _ngram_hashes(host, path),
        lambda ngram: pmod(F.hash(ngram), lit(len(model.weights))),
    )
    weights = nested_literal(model.weights, "array<double>")
    log_odds = aggregate(
        array_distinct(buckets),
        lit(model.bias),
        lambda acc, bucket: acc + weights[bucket],
    )
    return 1 / (1 + exp(-log_odds))
