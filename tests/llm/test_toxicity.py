"""Tests for the toxicity model trained on document-level labels. The insults and texts are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm.jobs import toxicity_scores
from tallyloom.llm.noisy_or import Bags, loss_gradient
from tallyloom.llm.toxicity import (
    ToxicityModel,
    _select_features,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tallyloom.llm.words import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import create_df, get_physical_plan, get_sample_dir

INSULTS = ("grobnik", "zwörg", "plonk")
DUPLICATED_TEXT = (
    "Quince marmalade keeps. " + generate_text(Random(9), 150) + ". You plonk."
)


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = Random(3), []
    for doc_id in range(400):
        sentences = [generate_text(rng, 8, 300) for _ in range(rng.randrange(1, 12))]
        if doc_id % 5 == 0:
            sentences[0] += " " + rng.choice(INSULTS)
        texts.append(". ".join(rng.sample(sentences, len(sentences))))
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(460)]
    texts += [f"{DUPLICATED_TEXT} w{i}" for i in range(60)] + [None, ""]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (460, 1), (461, 0), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, texts).withColumn("label", lit(1)),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_model_learns_toxic_sentences_from_document_labels(spark, model):
    text = "Héllo w1 w2. W3, you “ZWÖRG” w4! W5 v1.2 w6\ngrobnik"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text[span.start : span.end] for span in row.offending] == [
        "W3, you “ZWÖRG” w4",
        "grobnik",
    ]
    assert row.n_sentences == 4 and row.score > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = score_toxicity(
        documents(spark, ["w1 w2. w3? w4"]), model._replace(bias=-1.0), threshold=0
    ).first()
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in row.offending])
    )


def test_scores_match_brute_force_noisy_or_over_words_and_stems(spark):
    words = {"plonk": 2.5, "w1": 0.4, "same": 1.0, "straße": 0.7}
    stems = {"grob": 1.5, "w12": 0.9}
    hashes = [
        TokenizedTexts.alphanumeric(pa.array(list(terms))).hashes()
        for terms in (words, stems)
    ]
    features = np.append(hashes[0], ~hashes[1]).view(np.int64)
    weights = [*words.values(), *stems.values()]
    texts = [
        *EDGE_CASE_TEXTS,
        "Grobnik plonk, PLONK! grob\nv1.plonk w1?",
        generate_text(Random(1), 400, 130).replace("5 ", "5. "),
    ]

    def brute_force_score(text):
        sentences = [
            set(re.findall(r"[^\W_]+", part))
            for part in re.split(r"[.!?][\x00-\x20]|\n", text.lower())
        ]
        sentence_stems = [
            {stem for stem in stems for word in tokens if word[:-1].startswith(stem)}
            for tokens in sentences
        ]
        sentence_terms = [
            tokens & words.keys() | matched_stems
            for tokens, matched_stems in zip(sentences, sentence_stems)
            if tokens
        ]
        return 1 - np.prod(
            [
                1 / (1 + np.exp(sum(map((words | stems).get, terms)) - 4))
                for terms in sentence_terms
            ]
        )

    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, texts), ToxicityModel(features, np.array(weights), -4)
        ),
        "score",
    )
    assert scores == pytest.approx([brute_force_score(text or "") for text in texts])


def test_feature_selection_keeps_all_significant_features(spark):
    insults = [
        f"{chr(0x4E00 + n // 200)}{chr(0x4E00 + n % 200)}" for n in range(30_000)
    ]
    rows = [(" ".join(insults) + " the", True)] * 2 + [("the", False)] * 20
    features, _ = _select_features(create_df(spark, "text string, label boolean", rows))
    assert set(
        TokenizedTexts.alphanumeric(pa.array(insults)).hashes().view(np.int64)
    ) <= set(features)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    baseline_df = toxicity_scores(spark, get_sample_dir("sf0.01"))
    held_out_ids = {row.doc_id for row in baseline_df.where("held_out").collect()}
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in load_sample_rows("labels", "sf0.01")
    ]
    for name, rows in {
        "labels": flipped_labels,
        "documents": load_sample_rows("documents", "sf0.01"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_by_doc_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_doc_id(baseline_df, "score")


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    assert (
        collect_by_doc_id(
            score_toxicity(documents(spark, ["Quince marmalade keeps."]), model),
            "score",
        )[0]
        < 0.01
    )


def test_edge_case_and_long_texts_are_fully_scored_and_filter_preserves_columns(
    spark, model
):
    long_text = ". ".join(generate_text(Random(seed), 8, 300) for seed in range(30_000))
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text + " plonk"]
    ).withColumn("score", lit("mine"))
    scores = collect_by_doc_id(score_toxicity(docs, model), "score")
    assert scores[:4] == [0, 0, 0, 0] and max(scores[:-1]) < 0.5 < scores[-1]
    assert collect_by_doc_id(drop_toxic(docs, model), "score") == ["mine"] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_model_fit_on_fewer_than_two_classes_drops_nothing(spark, labels):
    docs = documents(spark, ["you plonk", "w1"])
    assert (
        drop_toxic(
            docs, fit_toxicity_model(docs, create_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_noisy_or_loss_gradient_matches_finite_differences():
    bags = Bags(
        *map(np.array, ([True, False], [3, 2], [0, 0, 1], [0, 0, 1, 2], [0, 1, 1, 0]))
    )

    def loss(w0, w1, leak):
        p_clean = 1 / (1 + np.exp([w0 + w1 - 3, w1 - 3, -3, leak, w0 - 3, -3, leak]))
        return -np.log(1 - p_clean[:4].prod()) - np.log(p_clean[4:].prod())

    params = np.array([0.7, 1.9, -2.0])
    numerical_gradient = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    np.testing.assert_allclose(
        loss_gradient(bags, params[:2], params[2], bias=-3),
        numerical_gradient,
        rtol=1e-5,
    )


def test_toxicity_job_is_accurate_on_held_out_documents(spark):
    scores_df = toxicity_scores(spark, get_sample_dir("sf0.1"))
    assert "Exchange" not in get_physical_plan(scores_df)
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    pairs = np.array(
        [
            (labels[r.doc_id], r.predicted)
            for r in scores_df.collect()
            if r.held_out and r.doc_id in labels
        ]
    )
    # Over 5% of the sample documents labelled toxic contain no insult, which caps the achievable recall.
    assert (
        pairs[pairs[:, 0] == 1, 1].mean() > 0.9
        and pairs[pairs[:, 0] == 0, 1].mean() < 0.01
    )
