"""End-to-end tests for the corpus pipeline. The injected documents and the credential are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm.jobs import ENCODING_TOKENIZER
from tallyloom.llm.pre_tokens import tokenizer_file
from tests.llm.support import collect_by_doc_id, documents, generate_text

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )


def run_pipeline(spark, data_dir, **tables):
    write_tables(data_dir, **tables)
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_text(rng, 30)
    texts = {
        doc_id: generate_text(rng, 40) + " grobnik" * (doc_id % 4 == 0)
        for doc_id in range(120)
    }
    clean_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    texts |= {
        200: "w1 w2. You grobnik!",
        201: texts[1].upper(),
        202: f"{generate_text(rng, 50)} {benchmark_text}",
        204: None,
        205: "",
    }
    texts[203] = "log in with password=notarealone today"
    rows = [
        (doc_id, text, text and len(text) or 0, "mine")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    result = run_pipeline(
        spark,
        tmp_path,
        documents=rows + rows[1:3],
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    expected = clean_texts | {203: "log in with [REDACTED] today", 204: None}
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(ENCODING_TOKENIZER))
    assert result.columns == [*SCHEMAS["documents"], "token_ids", "n_tokens"]
    assert [tuple(row) for row in result.orderBy("doc_id").collect()] == [
        (doc_id, text, len(text or ""), "mine", token_ids, len(token_ids))
        for doc_id, text in expected.items()
        for token_ids in [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        ]
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path).count() == 0


def test_stages_process_long_texts_without_truncation_and_accept_extra_columns(
    spark, tmp_path
):
    rng = Random(1)
    filler = ". ".join(generate_text(Random(seed), 20) for seed in range(8000))
    benchmark_text = generate_text(rng, 30)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    rows = [
        (doc_id, generate_text(rng, 40) + " grobnik" * toxic, 0, "")
        for doc_id, toxic in labels
    ]
    write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )
    texts = [
        f"{filler}. {suffix}"
        for suffix in ("You grobnik", benchmark_text, "password=notarealone")
    ]
    docs = documents(spark, texts).withColumns(
        {"token_ids": lit("mine"), "n_tokens": lit("mine")}
    )
    results = [
        stage(spark, docs.union(docs), str(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    ]

    assert [sorted(filtered_df.toPandas().doc_id) for filtered_df in results[:3]] == [
        [1, 1, 2, 2],
        [0],
        [0, 0, 2, 2],
    ]
    assert collect_by_doc_id(results[3], "text") == [
        text for text in (*texts[:2], f"{filler}. [REDACTED]") for _ in range(2)
    ]
    assert (
        all(result.dtypes == docs.dtypes for result in results[:4])
        and results[4].columns == docs.columns
    )
    token_ids = (
        Tokenizer.from_file(tokenizer_file(ENCODING_TOKENIZER))
        .encode(texts[0], add_special_tokens=False)
        .ids
    )
    assert (
        results[4].where("doc_id = 0").select("token_ids", "n_tokens").collect()
        == [(token_ids, len(token_ids))] * 2
    )
