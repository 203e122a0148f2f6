"""Tests for the URL filter's rules, n-gram model and query plan. All URLs are synthetic."""

from random import Random
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit

from tallyloom.llm.jobs import URL_RULES, url_verdicts
from tallyloom.llm.url_examples import build_seed_urls
from tallyloom.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.support import load_sample_rows
from tests.support import create_df, pairwise_auc, get_physical_plan, get_sample_dir

ALLOW_ALL_MODEL = UrlModel([0.0], -1.0)
CASES = [
    (
        "https://A.Example.NET/en/Page?x=/de/#y",
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://notexample.net/en/1", "notexample.net", "/en/1", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://subnet/en/", "subnet", "/en/", None, "allow"),
    (
        "http://www.example.com/de/\n1#top",
        "www.example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://Ä.org/fr/http://b.net/", "Ä.org", "/fr/http://b.net/", "org/fr/", "allow"),
    ("http://a.org/" + "é" * 200_000, "a.org", "/" + "é" * 200_000, None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_wins_and_existing_output_columns_are_overwritten(spark):
    pages = create_urls_df(spark, [case[0] for case in CASES]).withColumns(
        {"host": lit(1), "verdict": lit(2)}
    )
    classified = classify_urls(pages, ALLOW_ALL_MODEL, URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, classified.collect())) == CASES


def test_rule_order_breaks_ties_and_invalid_verdicts_are_rejected(spark):
    pages = create_urls_df(spark, ["http://a.org/xy"])
    rules = [UrlRule("block", "org", "/xy"), UrlRule("allow", "a.org", "/")]
    assert classify_urls(pages, ALLOW_ALL_MODEL, rules).first().verdict == "block"
    assert classify_urls(pages, ALLOW_ALL_MODEL, rules[::-1]).first().verdict == "allow"
    assert classify_urls(pages.limit(0), ALLOW_ALL_MODEL).count() == 0
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages, ALLOW_ALL_MODEL, [UrlRule("maybe", "org")])


def test_model_learns_from_hosts_and_paths_and_generalizes_to_unseen_urls(spark):
    rng, rows = Random(1), []
    for _ in range(500):
        blocked = rng.random() < 0.4
        topic = rng.choice(["wager", "potion"] if blocked else ["garden", "atlas"])
        site_id = rng.randrange(10**6)
        rows.append(
            (
                rng.choice(
                    [
                        f"http://{topic}{site_id}.test/a",
                        f"http://s{site_id}.test/{topic}/a",
                    ]
                ),
                int(blocked),
            )
        )
    model = fit_url_model(
        create_df(
            spark,
            "url string, blocked int",
            [*rows[:400], (None, 1), ("http://a.test", None)],
        )
    )
    classified = classify_urls(
        create_df(spark, "url string, blocked int", rows[400:]), model
    ).collect()
    assert [row.verdict == "block" for row in classified] == [
        row.blocked == 1 for row in classified
    ]


def test_probabilities_match_brute_force_sum_over_hashing_tf_buckets(spark):
    urls = [
        "http://Casino.test/aaaaaa/Ünï",
        "http://ab/c",
        "https://docs.example.org/en/12.html",
    ]
    model = UrlModel(np.random.default_rng(0).normal(size=97).tolist(), 0.3)
    ngrams = [
        (url, part, text[start : start + length])
        for url in urls
        for part, text in [
            ("host", urlsplit(url).hostname),
            ("path", urlsplit(url).path.lower()),
        ]
        for length in (3, 4, 5)
        for start in range(len(text) - length + 1)
    ]
    hashes = create_df(spark, "url string, part string, ngram string", ngrams).select(
        "url", F.hash("part", "ngram")
    )
    buckets = {
        (url, HashingTF(numFeatures=97).indexOf(value))
        for url, value in hashes.collect()
    }
    log_odds = np.array(
        [
            0.3
            + sum(
                model.weights[bucket]
                for bucket_url, bucket in buckets
                if bucket_url == url
            )
            for url in urls
        ]
    )
    classified = classify_urls(create_urls_df(spark, urls), model).collect()
    assert [row.block_probability for row in classified] == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_seed_labels_generalize_to_held_out_hosts(spark):
    seed_df = build_seed_urls(spark).withColumn("fold", crc32("original") % 4)
    models = {
        fold: fit_url_model(seed_df.where(f"fold != {fold}")) for fold in range(4)
    }
    held_out = {
        fold: seed_df.where(f"fold = {fold} AND url = original") for fold in models
    }
    classified = pd.concat(
        classify_urls(held_out[fold], model).toPandas()
        for fold, model in models.items()
    )
    predicted_blocked = classified.verdict == "block"
    # The AUC threshold is low because most seed words occur in only one host and many allowed hosts are hard negatives.
    assert (
        classified.host.is_unique
        and pairwise_auc(classified.blocked, classified.block_probability) > 0.65
    )
    assert min(models[0].weights) < 0 < max(models[0].weights)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, None], "block")]
)
def test_fewer_than_two_classes_yield_constant_model(spark, labels, verdict):
    model = fit_url_model(
        create_df(
            spark,
            "url string, blocked boolean",
            [("http://a.test/", x) for x in labels],
        )
    )
    assert (
        classify_urls(create_urls_df(spark, ["http://b.test/c"]), model).first().verdict
        == verdict
    )


def test_url_job_classifies_every_page_without_python_udfs_or_shuffle(spark):
    verdicts = url_verdicts(spark, get_sample_dir("sf0.01"))
    plan = get_physical_plan(verdicts)
    rows = verdicts.collect()
    assert not any(
        keyword in plan for keyword in ("Python", "Exchange", "from_json", "html")
    )
    assert len(rows) == len(load_sample_rows("pages", "sf0.01"))
    # In the sample pages, the spam sites are the hosts that contain a hyphen.
    misclassified = [
        row
        for row in rows
        if row.rule is None and (row.verdict == "block") != ("-" in row.host)
    ]
    assert not misclassified


def test_url_job_trains_on_input_labels_instead_of_seed_urls(spark, tmp_path):
    labels = [
        (f"http://{topic}{n}.test/", topic == "garden")
        for topic in ("garden", "casino")
        for n in range(20)
    ]
    create_df(spark, "url string, blocked boolean", labels).write.parquet(
        str(tmp_path / "url_labels.parquet")
    )
    pages = [(1, "http://garden.test/a"), (2, "http://casino.test/a")]
    create_df(spark, "page_id bigint, url string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert dict(
        url_verdicts(spark, str(tmp_path)).select("page_id", "verdict").collect()
    ) == {1: "block", 2: "allow"}
