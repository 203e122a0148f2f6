"""A seed dataset of labelled URLs, for crawls that have no labels of their own yet.

The URLs in ``url_labels.csv`` are synthetic and hand-labelled. They use domains reserved for documentation, so no real
site is named. Blocked categories are gambling, pornography, pill and fake shops, advertising, fraud and piracy. Many
allowed URLs are hard negatives: look-alikes (asteroids vs. steroids) or pages that only discuss those topics.
"""

from __future__ import annotations

import csv
from importlib import resources
from itertools import cycle, islice
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tallyloom.llm.expressions import nested_literal

SUBDOMAINS = ("", "www.", "m.", "blog.")
DOMAINS = ("example.com", "example.org", "example.net")
PATHS = ("", "index.html", "about", "en/12", "de/345.html", "fr/6789/", "es/page/20")
# URL variants per blocked and per allowed site name. Most of a crawl is benign, so the class prior should reflect that.
N_VARIANTS_BY_LABEL = {True: 14, False: 21}


def build_seed_urls(spark: SparkSession) -> DataFrame:
    """Build the seed DataFrame with ``url``, ``blocked`` and the ``original`` CSV URL that each row derives from.

    Every site name is augmented with the same generic URL variants, so that a model trained on so few rows does not
    overfit to a subdomain, top-level domain or language directory.
    """
    rows = []
    lines = (
        resources.files(__package__)
        .joinpath("url_labels.csv")
        .read_text("utf-8")
        .splitlines()
    )
    for original, label in csv.reader(lines[1:]):
        site_name, blocked = urlsplit(original).hostname.split(".")[-3], label == "1"
        variants = islice(
            zip(*map(cycle, (SUBDOMAINS, DOMAINS, PATHS))), N_VARIANTS_BY_LABEL[blocked]
        )
        urls = [
            original,
            *(
                f"https://{subdomain}{site_name}.{domain}/{path}"
                for subdomain, domain, path in variants
            ),
        ]
        rows += [
            {"url": url, "blocked": blocked, "original": original}
            for url in dict.fromkeys(urls)
        ]
    rows_literal = nested_literal(
        rows, "array<struct<url:string,blocked:boolean,original:string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))
