"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

The scan uses only built-in SQL functions, with the templates inlined as a literal, so it needs no shuffle or Python
UDF. Runtime is linear in the text length, regardless of the number of matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_prepend,
    array_remove,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.expressions import (
    nested_literal,
    let,
    named_struct,
    scan_array,
    text_of,
    temp_column_name,
)
from tallyloom.llm.license_texts import TEMPLATES

NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
SEGMENT_BOUNDARY_PATTERN = r"(?<=[.!?])\s+|\n"
# Field order matters: spans sort by start position, then by rank (best first).
SPANS_SCHEMA = "array<struct<first:int,rank:struct<order:double,reach:int,license:string>,dice:double>>"
OPEN_SPANS_SCHEMA = "array<struct<first:int,size:int,shared:int>>"
TEMPLATES_SCHEMA = (
    "array<struct<license:string,bigrams:array<bigint>,min_size:int,max_size:int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and the best match's ``license`` and ``dice``, overwriting columns with those names.

    ``templates`` maps each licence to its template texts. Each document is split into segments at line breaks and
    sentence boundaries. Every span of consecutive segments is compared with the templates as a set of word bigrams,
    lower-cased and without punctuation. A span scoring at least ``min_dice`` is a match, and reports its ``first`` and
    ``last`` segment as zero-based indices that skip segments without words.

    Matches are ranked by shared bigram count times Dice coefficient, so a full licence outranks any notice. Ties are
    broken by shorter span, then by licence name. When matches overlap, the later one replaces the earlier one only if
    it ranks higher. Overlaps are resolved per template first, then across templates. The remaining matches are sorted
    best first.

    Null, empty and single-word texts have no matches and get a null ``license`` and ``dice``. Texts are never truncated
    and duplicate rows are scanned independently. Empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared_templates = _prepare_templates(docs.sparkSession, templates, min_dice)
    text = text_of(text_col)
    candidates_col = temp_column_name()
    temp_col = temp_column_name()
    bigram_literals = ", ".join(
        f"{bigram}L"
        for bigram in sorted(
            {0}.union(*(template["bigrams"] for template in prepared_templates))
        )
    )
    matched_bigrams = expr(
        f"array_distinct(filter({temp_col}, bigram -> bigram IN ({bigram_literals})))"
    )
    scanned_df = (
        docs.withColumn(temp_col, _hash_text_bigrams(text))
        .withColumn(
            candidates_col,
            let(
                matched_bigrams,
                lambda bigrams: _filter_candidate_templates(
                    bigrams, prepared_templates
                ),
            ),
        )
        .withColumn(
            temp_col, when(size(candidates_col) > 0, _get_segment_bigrams(text))
        )
    )
    # Apply the steps separately: a single expression would be nested too deeply for Spark to resolve.
    for step in (
        lambda segments: transform(
            candidates_col, lambda template: _runs(segments, template, min_dice)
        ),
        lambda runs: flatten(transform(runs, _resolve_overlaps)),
        lambda runs: _best_first(_resolve_overlaps(runs)),
    ):
        scanned_df = scanned_df.withColumn(temp_col, let(col(temp_col), step))
    scanned_df = scanned_df.withColumn("license_matches", col(temp_col)).drop(
        candidates_col, temp_col
    )
    return scanned_df.withColumns(
        {name: get("license_matches", 0)[name] for name in ("license", "dice")}
    )


def _hash_text_bigrams(text: Column) -> Column:
    """Return the 64-bit hash of each word bigram in the text, including duplicates."""
    return let(_tokenize(text), _hash_adjacent_words)


def _tokenize(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return array_remove(split(normalised, NON_WORD_PATTERN), "")


def _hash_adjacent_words(words: Column) -> Column:
    n_pairs = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, n_pairs),
        F.slice(words, 2, n_pairs),
        lambda a, b: xxhash64(a, b),
    )


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], min_dice: float
) -> list[dict]:
    """Return each template's distinct bigrams and the size bounds a bigram set must meet to reach ``min_dice``."""
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    exploded = inline(
        nested_literal(records, "array<struct<license:string,text:string>>")
    )
    bigrams_df = (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .select("license", array_distinct(_hash_text_bigrams(col("text"))))
    )
    threshold = Fraction(str(min_dice))
    size_ratio = threshold / (2 - threshold)
    return [
        {
            "license": name,
            "bigrams": bigrams,
            "min_size": ceil(len(bigrams) * size_ratio),
            "max_size": floor(len(bigrams) / size_ratio),
        }
        for name, bigrams in bigrams_df.collect()
        if bigrams
    ]


def _filter_candidate_templates(
    text_bigrams: Column, prepared_templates: list[dict]
) -> Column:
    """Return the templates that share enough bigrams with the full text for a span to match.

    A match shares at least ``min_size`` bigrams with its template, so this prefilter has no false negatives. It
    eliminates most texts.
    """
    size_filtered = F.filter(
        nested_literal(prepared_templates, TEMPLATES_SCHEMA),
        lambda template: template["min_size"] <= size(text_bigrams),
    )
    return F.filter(
        size_filtered,
        lambda template: size(array_intersect(template["bigrams"], text_bigrams))
        >= template["min_size"],
    )


def _best_first(runs: Column) -> Column:
    def to_ranked_match(span: Column) -> Column:
        bounds = {"first": span["first"], "last": span["first"] + span["rank"]["reach"]}
        match = named_struct(
            license=span["rank"]["license"], dice=span["dice"], **bounds
        )
        return named_struct(rank=span["rank"], match=match)

    return sort_array(transform(runs, to_ranked_match))["match"]


def _get_segment_bigrams(text: Column) -> Column:
    """Group the text's bigrams by the segment they end in.

    Each entry records the segment where the bigram starts (``start``) and where its previous occurrence started
    (``before``). A bigram is new to a span if it starts inside the span and its previous occurrence did not, so a
    span's distinct bigrams can be counted without building a set.
    """

    def list_occurrences(segments: Column) -> Column:
        def get_bigrams_ending_in(words: Column, segment_idx: Column) -> Column:
            def add_position(bigram: Column, bigram_idx: Column) -> Column:
                return named_struct(
                    bigram=bigram,
                    start=segment_idx - (bigram_idx == 0).cast("int"),
                    piece=segment_idx,
                )

            return transform(
                let(
                    array_prepend(
                        words, element_at(get(segments, segment_idx - 1), -1)
                    ),
                    _hash_adjacent_words,
                ),
                add_position,
            )

        return sort_array(flatten(transform(segments, get_bigrams_ending_in)))

    def sort_by_segment(occurrences: Column) -> Column:
        def add_previous_start(current: Column, idx: Column) -> Column:
            previous = get(occurrences, idx - 1)
            previous_start = when(
                previous["bigram"] == current["bigram"], previous["start"]
            ).otherwise(-1)
            return named_struct(
                piece=current["piece"],
                start=current["start"],
                before=previous_start,
                bigram=current["bigram"],
            )

        return sort_array(transform(occurrences, add_previous_start))

    def group_by_segment(occurrences: Column) -> Column:
        def get_slice(start: Column, end: Column) -> Column:
            # Inside a higher-order function, ``slice`` would copy the whole array for every group.
            return transform(sequence(start, end - 1), lambda idx: occurrences[idx])

        def split_at(starts: Column) -> Column:
            return zip_with(
                starts,
                array_append(F.slice(starts, 2, size(starts)), size(occurrences)),
                get_slice,
            )

        # Each segment begins with exactly one bigram that crosses the boundary from the previous segment.
        boundaries = transform(
            occurrences,
            lambda occurrence, idx: when(
                occurrence["start"] < occurrence["piece"], idx
            ),
        )
        return let(array_compact(boundaries), split_at)

    non_empty_segments = F.filter(
        transform(split(text, SEGMENT_BOUNDARY_PATTERN), _tokenize),
        lambda words: size(words) > 0,
    )
    return let(
        let(let(non_empty_segments, list_occurrences), sort_by_segment),
        group_by_segment,
    )


def _runs(segments: Column, template: Column, min_dice: float) -> Column:
    """Return the best matching span, if any, that ends at each segment.

    A single pass extends all open spans one segment at a time. A span is pruned once it has too many non-template
    bigrams to ever match, or shares no more bigrams than the next shorter span, which it can then never outrank. The
    number of open spans is therefore bounded by the template size, however long or repetitive the text is.
    """
    template_size = size(template["bigrams"])

    def advance_spans(runs: Column, segment: Column) -> Column:
        def extend_spans(shared_bigrams: Column) -> Column:
            def extend_span(span: Column) -> Column:
                def count_new(bigrams: Column) -> Column:
                    return size(
                        F.filter(
                            bigrams,
                            lambda occurrence: (occurrence["before"] < first)
                            & (first <= occurrence["start"]),
                        )
                    )

                first = span["first"]
                return named_struct(
                    first=first,
                    size=span["size"] + count_new(segment),
                    shared=span["shared"] + count_new(shared_bigrams),
                )

            new_span = named_struct(
                first=segment[0]["piece"], size=lit(0), shared=lit(0)
            )
            return transform(concat(runs, array(new_span)), extend_span)

        def prune_spans(extended_spans: Column) -> Column:
            def is_viable(span: Column, idx: Column) -> Column:
                within_limit = (
                    span["size"] - span["shared"]
                    <= template["max_size"] - template_size
                )
                return within_limit & ~span["shared"].eqNullSafe(
                    get(extended_spans, idx + 1)["shared"]
                )

            return F.filter(extended_spans, is_viable)

        template_hits = F.filter(
            segment,
            lambda occurrence: array_contains(
                template["bigrams"], occurrence["bigram"]
            ),
        )
        return let(let(template_hits, extend_spans), prune_spans)

    def select_best_span(runs: Column, segment: Column) -> Column:
        def compute_dice(span: Column) -> Column:
            return 2 * span["shared"] / (span["size"] + template_size)

        def score_span(span: Column) -> Column:
            last_offset = segment[0]["piece"] - span["first"]
            rank = named_struct(
                order=-span["shared"] * compute_dice(span),
                reach=last_offset,
                license=template["license"],
            )
            return named_struct(
                rank=rank,
                run=named_struct(
                    first=span["first"], rank=rank, dice=compute_dice(span)
                ),
            )

        matching_spans = F.filter(runs, lambda span: compute_dice(span) >= min_dice)
        return array_compact(
            array(array_min(transform(matching_spans, score_span))["run"])
        )

    return scan_array(
        segments,
        array().cast(OPEN_SPANS_SCHEMA),
        advance_spans,
        select_best_span,
        SPANS_SCHEMA,
    )["outputs"]


def _resolve_overlaps(runs: Column) -> Column:
    """Scan spans in position order, keeping the higher-ranked one whenever a span overlaps the last one kept."""
    empty_spans = array().cast(SPANS_SCHEMA)

    def update_state(state: Column, span: Column) -> Column:
        current = get(state["held"], 0)
        overlaps = span["first"] <= current["first"] + current["rank"]["reach"]
        selected = when(
            overlaps & (current["rank"] <= span["rank"]), state["held"]
        ).otherwise(array(span))
        return named_struct(
            held=selected, settled=when(overlaps, empty_spans).otherwise(state["held"])
        )

    initial_state = named_struct(held=empty_spans, settled=empty_spans)
    scan_result = let(
        sort_array(runs),
        lambda spans: scan_array(
            spans,
            initial_state,
            update_state,
            lambda state, _: state["settled"],
            SPANS_SCHEMA,
        ),
    )
    return let(
        scan_result, lambda result: concat(result["outputs"], result["state"]["held"])
    )
