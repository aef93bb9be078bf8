"""Test that stored tables stay usable without their inputs and go stale only when source rows change."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    collect_as_dict,
    configured,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
)
from tests.small_study import small_study_tables
from tractmark import cli
from tractmark.jobs import analytic_tables, evaluation, exploration
from tractmark.operators.area_index import AreaIndex
from tractmark.plans import layers
from tractmark.plans.comparison import best_available, extract_ground_truth
from tractmark.plans.evaluation import aggregate_per_response
from tractmark.plans.strategies import STRATEGIES, resolve_all
from tractmark.plans.study import Study
from tractmark.schemas import INPUT_SCHEMAS
from tractmark.sources.errors import InputError
from tractmark.sources.inputs import InputFolder, get_source_states
from tractmark.sources.files import SharedPath
from tractmark.sources.lineage import is_stale, compute_row_digest
from tractmark.sources.store import TableStore


def replace_table(input_dir: Path | str, name: str, rows: list) -> None:
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS[name]), f"{input_dir}/{name}.parquet"
    )


@pytest.fixture(scope="module")
def archive(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory with a stored comparison table and all inputs except the geocoder tables."""
    excluded_tables = ["postgis_gc", "degauss_gc", "nominatim_gc"]
    archive_dir = write_inputs(
        tmp_path_factory.mktemp("archive"), small_study_tables(), excluded_tables
    )
    analytic_tables.build_comparison(spark, small_dir, archive_dir)
    return archive_dir


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_digest(*rows) -> str:
        return compute_row_digest(
            frame(spark, rows, "a string, b struct<c: string, d: string>")
        )

    row_a = ("x", None)
    row_b = (None, ("x", None))
    row_c = (None, (None, "x"))
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    assert (
        len(
            {
                compute_digest(),
                compute_digest(row_a),
                compute_digest(row_b),
                compute_digest(row_c),
                compute_digest(row_a, row_a),
                compute_digest(row_b, row_b),
            }
        )
        == 6
    )


def test_detects_changed_input_when_other_inputs_are_missing(
    spark, archive, tmp_path, capsys
):
    def get_status() -> str:
        assert (
            cli.main(["status", "--input", archive_copy, "--output", archive_copy]) == 0
        )
        return " ".join(capsys.readouterr().out.split())

    archive_copy = str(shutil.copytree(archive, tmp_path / "copy"))
    assert evaluation.match_rate(spark, archive_copy).count() == 3
    assert (
        get_status()
        == "comparison current degauss_gc absent, nominatim_gc absent, postgis_gc absent"
    )
    replace_table(archive_copy, "locations", small_study_tables()["locations"][1:])
    assert get_status().startswith(
        "comparison stale degauss_gc absent, locations changed,"
    )
    for job in (evaluation.match_rate, evaluation.evaluation_report):
        with pytest.raises(InputError, match="postgis_gc is missing"):
            job(spark, archive_copy)


def test_refresh_preserves_lineage_of_missing_inputs(
    spark, archive, small_dir, store, output_dir
):
    analytic_tables.refresh_comparison(spark, archive, output_dir)
    refreshed_paths = store.paths("comparison")
    analytic_tables.build_best_available(spark, small_dir, output_dir)
    assert store.paths("comparison") == refreshed_paths


def test_rebuilds_only_stages_downstream_of_changed_table(
    spark, tmp_path, store, output_dir
):
    tables = small_study_tables()
    input_dir = write_inputs(tmp_path / "inputs", tables)
    table_names = collect_as_dict(
        analytic_tables.rebuild_analytic_tables(spark, input_dir, output_dir),
        "table_name",
        "1",
    )
    paths_before = {name: store.paths(name) for name in table_names}
    replace_table(input_dir, "locations", tables["locations"][::-1])
    replace_table(input_dir, "degauss_gc", tables["degauss_gc"][1:])
    source_states = get_source_states(InputFolder(spark, input_dir), store)
    analytic_tables.rebuild_analytic_tables(spark, input_dir, output_dir)
    rebuilt_tables = {
        name for name in table_names if store.paths(name) != paths_before[name]
    }
    assert {
        name for name, states in source_states.items() if is_stale(states)
    } == rebuilt_tables
    assert source_states["centroid"] == {"best_available": "stale"}
    assert not any(
        map(is_stale, get_source_states(InputFolder(spark, input_dir), store).values())
    )
    assert rebuilt_tables == {
        "degauss_census",
        "comparison",
        "best_available",
        "centroid",
    }
    assert collect_as_dict(
        store.read("comparison", "geocoder = 'degauss'"), "location_id", "failure"
    )[1]


def test_per_location_transforms_do_not_shuffle_stored_comparison(spark, archive):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf_overrides):
        study = Study(spark, archive)
        stored_df = study.comparison(True, True, True)
        exploration_df = study.exploration(tracts=True)
        resolved_df = resolve_all(
            exploration_df, STRATEGIES, study.layers.tracts, study.long_replies
        )
        for df in (
            aggregate_per_response(stored_df),
            best_available(stored_df),
            extract_ground_truth(stored_df),
            exploration_df,
            resolved_df,
        ):
            assert "Bucketed: true" in get_physical_plan(df) and not re.search(
                r"\bExchange", get_physical_plan(df)
            )
    assert not spark.catalog.listTables()


def test_skips_bucketing_when_location_key_is_skewed(
    spark, tmp_path, store, output_dir
):
    tables = small_study_tables()
    tables["nominatim_gc"] += [
        (9, result_id, "0.5", "10.4") for result_id in range(1, 3_000)
    ]
    analytic_tables.build_comparison(
        spark, write_inputs(tmp_path / "inputs", tables), output_dir
    )
    assert "Bucketed: true" not in get_physical_plan(
        aggregate_per_response(store.read("comparison"))
    )


def test_bucketed_table_supports_empty_data_and_special_characters_in_path(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "it's 100% odd"))
    assert store.write("numbers", spark.range(0), bucket_by="id").isEmpty()
    store.write("numbers", spark.range(20), bucket_by="id")
    assert collect_sorted_rows(store.read("numbers", "id = 7")) == [(7,)]
    store.append("numbers", spark.range(7, 8))
    assert collect_sorted_rows(store.read("numbers", "id = 7")) == [(7,), (7,)]


def test_append_is_atomic_and_does_not_list_previous_appends(spark, store, monkeypatch):
    listings, original_names = [], SharedPath.names
    with monkeypatch.context() as patch:
        patch.setattr(
            SharedPath,
            "names",
            lambda path: listings[-1].extend(entries := original_names(path))
            or entries,
        )
        for i in range(6):
            listings.append([])
            store.append("numbers", spark.range(i, i + 1, 1, 1))
    assert listings[1:] == [["v000001"]] * 5
    with pytest.raises(Exception, match="stopped"):
        store.append(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) id"),
        )
    assert collect_sorted_rows(store.read("numbers")) == list(zip(range(6)))


def test_new_application_reuses_stored_index_unless_layer_changed(
    spark, tmp_path, monkeypatch
):
    tables = small_study_tables()
    build_calls = []
    original_build = AreaIndex.build
    monkeypatch.setattr(
        AreaIndex,
        "build",
        lambda *args, **kwargs: build_calls.append(1)
        or original_build(*args, **kwargs),
    )

    def query_index(dir_name: str, areas: list) -> tuple[list[int], int]:
        # Clear the in-memory cache to simulate a new application, which only sees stored indexes.
        monkeypatch.setattr(layers, "_opened", {})
        index = Study(
            spark, write_inputs(tmp_path / dir_name, {"tribal_areas": areas})
        ).layers.tribal
        return index.all_holding(
            spark.range(1), "0.5D", "11.2D", "areas"
        ).first().areas, len(build_calls)

    with configured(spark, {layers.INDEX_DIR_CONF_KEY: str(tmp_path / "indexes")}):
        assert query_index("first", tables["tribal_areas"]) == ([1, 2], 1)
        (index_dir,) = (tmp_path / "indexes").iterdir()
        (index_dir / "0 unfinished" / "cells").mkdir(parents=True)
        assert query_index("copy", tables["tribal_areas"]) == ([1, 2], 1)
        assert query_index("first", tables["tribal_areas"][1:]) == ([2], 2)
