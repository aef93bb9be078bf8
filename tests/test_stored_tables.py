"""Tests for overwrites, resuming and idempotency: stored tables after a job fails or is rerun."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import collect_as_dict, collect_sorted_rows, write_inputs
from tests.expected import assert_same_rows
from tests.small_study import small_study_tables
from tractmark.cli import main
from tractmark.jobs import all_jobs, analytic_tables, audits, evaluation, ingest
from tractmark.operators.joins import DuplicateKeyError
from tractmark.plans import stages
from tractmark.sources.inputs import InputError, InputFolder
from tractmark.sources.scratch import get_shared_folder, stage


def test_failed_write_preserves_existing_table(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) id"),
        )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,), (2,)]


def test_files_without_manifest_are_ignored(spark, store):
    spark.range(3).write.parquet(f"{store.root}/numbers/v000001")
    assert not store.has("numbers")
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_overwriting_table_from_itself_retains_superseded_versions(spark, store):
    store.write("numbers", spark.range(2))
    store.append("numbers", spark.range(5, 6))
    old_paths = version_path, append_path = store.paths("numbers")
    assert store.superseded() == []
    doubled_df = store.write(
        "numbers", store.read("numbers").selectExpr("id * 2 AS id")
    )
    assert collect_sorted_rows(doubled_df) == [(0,), (2,), (10,)]
    assert store.superseded() == [version_path] and Path(append_path).is_relative_to(
        version_path
    )
    assert all(Path(path).exists() for path in old_paths)


def test_partition_values_preserve_leading_zeros(spark, store):
    df = spark.sql("SELECT '02' AS state, 1 AS n")
    assert collect_sorted_rows(store.write("states", df, ["state"])) == [("02", 1)]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    (file,) = stage(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_all_input_errors_are_reported_before_any_stage_runs(
    spark, tmp_path, output_dir
):
    spark.sql("SELECT 'a' AS location_id").write.parquet(
        str(tmp_path / "locations.parquet")
    )
    with pytest.raises(InputError) as exc_info:
        analytic_tables.rebuild_analytic_tables(spark, str(tmp_path), output_dir)
    assert "locations.location_id should be bigint but is string" in str(exc_info.value)
    assert "locations.latitude should be double but is missing" in str(exc_info.value)
    assert "table ruca_sheet is missing" in str(exc_info.value)
    assert not Path(output_dir).exists()


def test_rebuild_resumes_from_failed_stage(
    spark, small_dir, output_dir, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            stages, "best_available", lambda df: df.filter("raise_error('stopped')")
        )
        analytic_tables.rebuild_analytic_tables(spark, small_dir, output_dir)
    completed_paths = {
        name: store.paths(name)
        for name in ("loc_class", "degauss_census", "comparison")
    }
    assert all(completed_paths.values()) and not store.has("best_available")

    assert (
        main(
            [
                "run",
                "rebuild_analytic_tables",
                "--input",
                small_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert {name: store.paths(name) for name in completed_paths} == completed_paths
    expected_df = analytic_tables.build_comparison(spark, small_dir)
    assert_same_rows(
        store.read("comparison").select(*expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )
    assert store.read("centroid").count() == 6


def test_changed_inputs_invalidate_stored_results(spark, tmp_path, output_dir):
    tables = small_study_tables()
    input_dir = write_inputs(tmp_path / "inputs", tables)
    before_df = analytic_tables.build_comparison(spark, input_dir, output_dir)
    write_inputs(tmp_path / "inputs", tables | {"tribal_areas": []})
    after_df = analytic_tables.build_comparison(spark, input_dir, output_dir)
    assert collect_as_dict(before_df, "location_id", "loc_class")[4] == "tribal"
    assert (
        collect_as_dict(after_df, "location_id", "loc_class")[4] == "nonurban nontribal"
    )


def test_duplicate_keys_fail_comparison_and_strict_audit(spark, tmp_path):
    tables = small_study_tables()
    tables["degauss_gc"].append((1, 1, 0.5, 11.0))
    input_dir = write_inputs(tmp_path, tables)
    with pytest.raises(DuplicateKeyError, match="'location_id': 1"):
        analytic_tables.build_comparison(spark, input_dir)
    with pytest.raises(DuplicateKeyError, match="1 candidates"):
        audits.border_candidate_audit(spark, input_dir, strict=True)


def test_upsert_locations_is_idempotent(spark, small_dir, output_dir, store):
    first_df = ingest.upsert_locations(spark, small_dir, output_dir)
    changed_df = first_df.filter("change != 'unchanged'")
    assert collect_as_dict(changed_df, "location_id", "change") == {
        2: "updated",
        13: "inserted",
    }
    stored_rows = collect_sorted_rows(store.read("locations"))
    second_df = ingest.upsert_locations(spark, small_dir, output_dir)
    assert collect_sorted_rows(second_df.select("change").distinct()) == [
        ("unchanged",)
    ]
    assert collect_sorted_rows(store.read("locations")) == stored_rows
    assert (
        collect_sorted_rows(InputFolder(spark, output_dir).read("locations"))
        == stored_rows
    )


def test_refresh_comparison_is_idempotent(spark, small_dir, output_dir):
    first_df = analytic_tables.refresh_comparison(spark, small_dir, output_dir)
    assert collect_sorted_rows(
        first_df.filter("refreshed"), "location_id", "result_id", "gc_tract_correct"
    ) == [
        (7, None, None),
        (9, 1, False),
    ]
    assert collect_sorted_rows(
        analytic_tables.refresh_comparison(spark, small_dir, output_dir)
    ) == collect_sorted_rows(first_df)


@pytest.mark.parametrize("build", ["build_comparison", "rebuild_analytic_tables"])
def test_full_build_overwrites_refreshed_comparison(
    spark, small_dir, output_dir, store, build
):
    assert (
        analytic_tables.refresh_comparison(spark, small_dir, output_dir).count() == 36
    )
    all_jobs()[build](spark, small_dir, output_dir)
    assert store.read("comparison").count() == 37


def test_evaluation_report_tables_match_reference_sql(
    spark, data_dir, expected, output_dir, store
):
    evaluation.evaluation_report(spark, data_dir, output_dir)
    report_names = [
        name
        for name in store.root.names()
        if name not in ("comparison", "best_available")
    ]
    assert len(report_names) == 12
    for name in report_names:
        assert_same_rows(store.read(name).toArrow(), expected.table(name))


def test_cli_lists_and_runs_jobs_and_rejects_unknown_parameters(
    spark, small_dir, output_dir, store, capsys
):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    run_args = [
        "run",
        "sample_trial_locations",
        "--input",
        small_dir,
        "--output",
        output_dir,
        "--set",
    ]
    assert [
        main([*run_args, setting]) for setting in ("size=3", "size=4", "colour=red")
    ] == [0, 0, 1]
    assert "no parameter colour" in capsys.readouterr().err
    assert store.read("sample_trial_locations").count() == 4
    assert main(["superseded", "--output", output_dir]) == 0
    assert capsys.readouterr().out.split() == [
        f"{output_dir}/sample_trial_locations/v000001"
    ]
