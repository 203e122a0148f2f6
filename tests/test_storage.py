"""Tests for job outputs, keyed tables, resumable stages and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull

from tallyloom.plans.risk.card_store import CardFeatureStore
from tallyloom.runtime import (
    run_concurrently,
    materialize,
    new_checkpoint_path,
    get_checkpoint_dir,
)
from tallyloom.sources import files
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.stages import MANIFEST_FILE, run_stage
from tallyloom.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    create_df,
    measure_job_metrics,
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    stop,
)


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert new_checkpoint_path(spark, "a").startswith(
        get_checkpoint_dir(spark)
    ) and new_checkpoint_path(spark, "a") != new_checkpoint_path(spark, "a")
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [spark.range(1).count, stop])


@pytest.mark.parametrize("write", [Outputs.store, Outputs.deliver])
def test_rerun_overwrites_previous_job_output(spark, tmp_path, write):
    write(Outputs(spark, str(tmp_path)), "table", spark.range(50))
    assert collect_sorted_rows(
        write(Outputs(spark, str(tmp_path)), "table", spark.range(1))
    ) == [(0,)]


def test_external_files_and_input_tables_are_never_overwritten(spark, tmp_path):
    output_dir = tmp_path / "with space"
    outputs = Outputs(spark, str(output_dir))
    stored_df = outputs.store("own", spark.range(2))
    (output_dir / "raw.csv").write_text("precious")
    with pytest.raises(FileExistsError, match="not written by a job"):
        outputs.export("raw", spark.range(1))
    with pytest.raises(FileExistsError, match="is an input"):
        outputs.store("own", stored_df.where("id > 0"))
    assert (output_dir / "raw.csv").read_text() == "precious" and stored_df.count() == 2


def test_keyed_table_upserts_match_reference_dict_across_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2), {}
    for step, changes in enumerate(
        [{1: "a", 2: "b", 9: None}, {2: None, 3: "c"}, {}, {1: "d", 3: None}, {2: "e"}]
    ):
        changes_df = create_df(spark, "key int, text string", list(changes.items()))
        assert table.upsert(changes_df, f"step-{step}", deleted=col("text").isNull())
        expected = {key: text for key, text in (expected | changes).items() if text}
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2
    assert not table.upsert(
        create_df(spark, "key int, text string", [(1, "again")]), "step-0"
    )


def test_small_upserts_are_merged_without_full_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2, buckets=2)
    table.upsert(
        spark.range(20_000).selectExpr("id", "md5(string(id)) AS text"), "load"
    )
    for key, text in enumerate([None, "a", "b", "c"]):
        table.upsert(
            create_df(spark, "id bigint, text string", [(key, text)]),
            f"step-{key}",
            isnull("text"),
        )
    assert (
        len(list(tmp_path.glob("*-full-*.done"))) == 1
        and table.read().count() == 19_999
    )
    assert collect_sorted_rows(table.lookup(spark.range(4).selectExpr("int(id)"))) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_single_key_merge_reads_one_bucket_and_filters_before_ranking(spark, tmp_path):
    store = CardFeatureStore(spark, str(tmp_path))
    table = KeyedTable(spark, str(tmp_path), ["sk_id_curr"])
    all_keys_df = spark.range(500).selectExpr("id AS sk_id_curr", "1D AS amt_balance")
    single_key_df = all_keys_df.where("sk_id_curr = 7")
    store.merge(all_keys_df, delivery=0)
    store.merge(single_key_df, delivery=1)
    # Deliberately corrupt the other buckets so that reading any of them would fail.
    (target_bucket,) = tmp_path.glob("*-changes-*/_bucket=*")
    other_bucket_files = [
        file
        for file in tmp_path.glob("*-full-*/*/*.parquet")
        if file.parent.name != target_bucket.name
    ]
    for file in other_bucket_files:
        file.write_bytes(b"ruined")
    store.merge(single_key_df, delivery=2)
    result_df = table.lookup(single_key_df)
    assert (
        "LeftSemi"
        in get_physical_plan(result_df).partition("Exchange hashpartitioning")[2]
    )
    assert len(other_bucket_files) > 20 and result_df.select("size").first() == (3,)


def test_second_job_merges_into_existing_report(spark, tmp_path):
    Outputs(spark, str(tmp_path)).report(first=1, shared=1)
    Outputs(spark, str(tmp_path)).report(shared=2)
    assert read_report(tmp_path) == {"first": 1, "shared": 2}


def test_failed_merge_preserves_previous_features_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    schema = "sk_id_curr bigint, amt_balance double"
    store = CardFeatureStore(spark, str(tmp_path))
    store.merge(create_df(spark, schema, [(1, 2.0), (2, None)]), delivery=5)
    rows_before = collect_sorted_rows(store.read())
    late_df = create_df(spark, schema, [(1, 4.0), (3, 1.0)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_json", stop)
        store.merge(late_df, delivery=4)
    assert collect_sorted_rows(store.read()) == rows_before

    assert store.merge(late_df, delivery=4) and not store.merge(late_df, delivery=4)
    assert collect_sorted_rows(store.read()) == [
        (1, 5, 2, 3.0, 2.0, 4.0, 6.0, 2.0),
        (2, 5, 1, None, None, None, 0.0, None),
        (3, 4, 1, 1.0, 1.0, 1.0, 1.0, None),
    ]


def test_stage_is_reused_only_if_complete_and_intact_with_same_cache_key(
    spark, tmp_path
):
    def run(
        cache_key,
        build=lambda outputs: outputs.store("rows", spark.range(3, numPartitions=1)),
        reuse=True,
    ):
        return run_stage(
            Outputs(spark, str(tmp_path)), "stage", cache_key, build, reuse
        )

    first_run = run({"input": 1})
    second_run = run({"input": 1}, build=stop)
    assert (
        not first_run.reused
        and second_run.reused
        and second_run.build_id == first_run.build_id
    )
    assert run({"input": 2}).build_id != first_run.build_id

    with pytest.raises(SimulatedCrash):
        run({"input": 2}, build=stop, reuse=False)
    assert not run({"input": 2}).reused

    # Simulate corruption: first a manifest truncated mid-write, then an emptied data file.
    (tmp_path / "stage" / MANIFEST_FILE).write_text('{"finished": tr')
    assert not run({"input": 2}).reused
    next((tmp_path / "stage" / "rows.parquet").glob("part-*")).write_bytes(b"")
    assert not run({"input": 2}).reused


def test_lookup_of_few_keys_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(2_000_000).selectExpr("id AS key", "sin(id) AS x"), "all")
    table.upsert(spark.range(1).selectExpr("id AS key", "-5D AS x"), "one")
    keys_df = spark.range(0, 2_000_000, 10_000).toDF("key")
    rows, metrics = measure_job_metrics(
        spark, lambda: collect_sorted_rows(table.lookup(keys_df))
    )
    assert (
        rows
        == collect_sorted_rows(keys_df.selectExpr("key", "IF(key = 0, -5D, sin(key))"))
        and metrics.rows_read < 120_000
    )


def test_bucketed_table_keeps_bucketing_across_sessions_and_can_be_overwritten(
    spark, tmp_path
):
    outputs = Outputs(spark, str(tmp_path / "it's here"))
    df = spark.range(50).selectExpr("id", "id % 2 AS part")
    outputs.store("rows", df.where("part = 0"), ["part"], bucket_by="id")
    assert outputs.store("rows", df, ["part"], bucket_by="id").count() == 50
    for table in spark.catalog.listTables(pattern="tallyloom_*"):
        spark.sql(f"DROP TABLE {table.name}")
    sums_df = outputs.load("rows").groupBy("id").sum("part")
    assert collect_sorted_rows(sums_df) == collect_sorted_rows(
        df
    ) and "Exchange" not in get_physical_plan(sums_df)
    assert collect_sorted_rows(outputs.store("rows", spark.range(1))) == [(0,)]


def test_wide_tables_use_small_reader_batch_size_unless_configured(
    spark, tmp_path, configure
):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.range(300).selectExpr("string(id) AS id", "id / 2 AS a").write.parquet(
        f"{tmp_path}/value_test.parquet"
    )
    configure(config_key, 1000)
    read_table(spark, str(tmp_path), "value_test")
    assert spark.conf.get(config_key) == "1000"
    spark.conf.unset(config_key)
    df = read_table(spark, str(tmp_path), "value_test")
    assert spark.conf.get(config_key) == "128" and dict(df.collect()) == {
        str(i): i / 2 for i in range(300)
    }
