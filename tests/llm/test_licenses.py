"""Tests for license detection against a brute-force comparison of every span with every template."""

import re
import time
from collections import defaultdict
from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import lit, size

from tallyloom.llm.jobs import license_report
from tallyloom.llm.license_texts import (
    APACHE_HEADER,
    FULL_TEXTS,
    MIT,
    SHORT_TEMPLATES,
    TEMPLATES,
)
from tallyloom.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import get_physical_plan, get_sample_dir


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [
    (name, bigrams(text)) for name, texts in TEMPLATES.items() for text in texts
]


def select_best_matches(candidates):
    selected = []
    for candidate in sorted(candidates):
        if not selected or candidate[0] > selected[-1][0] + selected[-1][1][1]:
            selected.append(candidate)
        elif candidate[1] < selected[-1][1]:
            selected[-1] = candidate
    return selected


def brute_force_license_matches(text, min_dice=0.8):
    segments = [
        s for s in re.split(r"(?a)(?<=[.!?])\s+|\n", text) if re.search(r"[^\W_]", s)
    ]
    doc_bigrams = bigrams(text)
    # Upper bound on Dice: at best, a span has every bigram the document shares with the template and no others.
    templates = [
        (name, grams)
        for name, grams in TEMPLATE_BIGRAMS
        if 2 * (n := len(doc_bigrams & grams)) / (n + len(grams)) >= min_dice
    ]
    bounds = combinations(range(len(segments) + 1), 2) if templates else []
    spans, matches = [
        (first, end - 1, bigrams(" ".join(segments[first:end])))
        for first, end in bounds
    ], []
    for name, template_bigrams in templates:
        candidates_by_end = defaultdict(list)
        for first, last, span_bigrams in spans:
            if (
                dice := 2
                * len(span_bigrams & template_bigrams)
                / (len(span_bigrams) + len(template_bigrams))
            ) >= min_dice:
                candidates_by_end[last].append(
                    (
                        first,
                        (
                            -len(span_bigrams & template_bigrams) * dice,
                            last - first,
                            name,
                        ),
                        dice,
                    )
                )
        matches += select_best_matches(
            min(candidates, key=itemgetter(1))
            for candidates in candidates_by_end.values()
        )
    return [
        {"license": name, "dice": dice, "first": first, "last": first + last_offset}
        for first, (_, last_offset, name), dice in sorted(
            select_best_matches(matches), key=itemgetter(1, 2, 0)
        )
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, texts = Random(2), list(EDGE_CASE_TEXTS)
    # License templates, deliberately truncated or padded for this test.
    for template in rng.sample(
        [text for variants in SHORT_TEMPLATES.values() for text in variants], 60
    ):
        words = template.split()
        edited = (
            " ".join(words[rng.randrange(len(words) // 2 + 1) :])
            + " "
            + generate_text(rng, rng.randrange(4))
        )
        texts.append(
            rng.choice(["\n", "\n\n", "\r\n \r\n"]).join(
                [generate_text(rng, 9), edited, generate_text(rng, 2)]
            )
        )
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), min_dice=min_dice), "license_matches"
    )
    assert actual == [
        brute_force_license_matches(text or "", min_dice) for text in texts
    ] and any(actual)


def test_detects_full_texts_comment_headers_and_single_line_notices(spark):
    header = "\n".join(f"# {line}" for line in APACHE_HEADER.strip().splitlines())
    texts = [
        "Copyright (c) Somebody\n\n" + MIT.replace(".\n", ".\n\n"),
        f"{header}\n\n{generate_text(Random(0), 300)}",
        generate_text(Random(1), 100_000) + "\nRELEASED under the *MIT* licence",
        "The MIT campus has a license plate museum.",
        "Copyright by Somebody and others. All rights reserved. Printed on paper.",
    ]
    docs = documents(spark, texts).withColumns(
        {"license": lit(0), "license_matches": lit(0)}
    )
    assert collect_by_doc_id(scan_licenses(docs), "license") == [
        "MIT",
        "Apache-2.0",
        "MIT",
        None,
        "all-rights-reserved",
    ]


def test_detects_multi_paragraph_licenses_in_long_texts(spark):
    rng = Random(3)
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause"]
    texts = []
    # Real license texts embedded in synthetic documents.
    for name in names:
        spaced = TEMPLATES[name][0].replace(".\n", ".\n\n").replace(":\n", ":\n\n")
        unwrapped = re.sub(r"(?<!\n)\n(?!\n)", " ", spaced).strip()
        for variant in (
            spaced,
            spaced.replace("\n", "\r\n# "),
            spaced.replace(" ", "\n"),
            unwrapped,
        ):
            texts.append(
                f"{generate_text(rng, 2000)}\n\n{variant} {generate_text(rng, 2000)}"
            )
    scanned_df = scan_licenses(documents(spark, texts))
    assert collect_by_doc_id(scanned_df, "license") == [
        name for name in names for _ in range(4)
    ]
    assert collect_by_doc_id(scanned_df, "dice") == [1] * len(texts)


def test_reports_every_occurrence_regardless_of_line_count(spark):
    text = (
        "free\nfor\n"
        + "for\n" * 20_000
        + "one\nand\nall\n"
        + generate_text(Random(4), 50)
        + "\nfree for\none and all"
    )
    (matches,) = collect_by_doc_id(
        scan_licenses(documents(spark, [text]), {"a": ["Free for one and all"]}),
        "license_matches",
    )
    assert [(match["dice"], match["first"]) for match in matches] == [
        (1, 20_006),
        (8 / 9, 0),
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_multi_segment_scan_matches_brute_force(spark, min_dice):
    rng, texts = Random(5), []
    # License templates, deliberately edited, repeated and split into segments for this test.
    for template in (variants[0] for variants in SHORT_TEMPLATES.values()):
        words = f"{generate_text(rng, 30)} {template} {generate_text(rng, rng.randrange(9))} {template}".split()
        edited = [word if rng.random() > 0.03 else rng.choice(words) for word in words]
        texts.append(
            "".join(
                word + rng.choices([" ", "\n", ". ", "\n\n"], [30, 1, 1, 1])[0]
                for word in edited
            )
        )
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), min_dice=min_dice), "license_matches"
    )
    assert actual == [brute_force_license_matches(text, min_dice) for text in texts]
    assert any(
        match["last"] > match["first"] for matches in actual for match in matches
    )


def test_full_licenses_take_precedence_over_embedded_notices_and_headers(spark):
    bsd = (
        "Copyright (c) The Regents.\nAll rights reserved.\n"
        + TEMPLATES["BSD-3-Clause"][0]
    )
    texts = {**FULL_TEXTS, "BSD-3-Clause": bsd.replace("COPYRIGHT HOLDERS", "REGENTS")}
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, [*texts.values(), MIT + APACHE_HEADER])),
        "license_matches",
    )
    expected = [
        *([name] for name in FULL_TEXTS),
        ["BSD-3-Clause", "all-rights-reserved"],
        ["MIT", "Apache-2.0"],
    ]
    assert [[match["license"] for match in matches] for matches in actual] == expected


def test_scan_time_scales_linearly_with_notice_count(spark):
    def time_scan(n_notices):
        docs = documents(
            spark,
            ["".join(f"Photo {n}. All rights reserved.\n" for n in range(n_notices))],
        )
        counts_df = scan_licenses(docs).select(size("license_matches"))
        start_time = time.perf_counter()
        assert counts_df.collect() == [(n_notices,)]
        return time.perf_counter() - start_time

    assert 15 * time_scan(5000) > time_scan(50_000)


def test_breaks_ties_by_name_and_handles_empty_inputs(spark):
    docs = documents(spark, ["free for all"])
    assert collect_by_doc_id(
        scan_licenses(docs, {"b": ["Free for all"], "a": ["free, for all!", ""]}),
        "license",
    ) == ["a"]
    assert collect_by_doc_id(scan_licenses(docs, {}), "license") == [None]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_job_scans_all_documents_without_python_udfs_or_shuffle(spark):
    report = license_report(spark, get_sample_dir("sf0.001"))
    assert not any(
        operator in get_physical_plan(report)
        for operator in ("Python", "Exchange", "from_json")
    )
    expected = [
        next((match["license"] for match in brute_force_license_matches(text)), None)
        for text in load_sample_texts()
    ]
    assert collect_by_doc_id(report, "license") == expected and any(expected)
