"""Jobs that build and refresh the analytic tables used by the reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns, quoted
from tractmark.operators.joins import union_by_name
from tractmark.operators.nearest_area import with_nearest_area
from tractmark.plans import comparison, stages, updates
from tractmark.plans.comparison import POINT_COLUMNS
from tractmark.plans.stages import StageTables
from tractmark.plans.study import Study
from tractmark.schemas import CANDIDATE_KEY
from tractmark.sources.geoparquet import read_geoparquet, write_geoparquet
from tractmark.sources.store import TableStore
from tractmark.sources.wkb_tables import (
    decode_points,
    encode_points,
    compute_point_extent,
)


def classify_locations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every location as territory, tribal, urban or nonurban. Writes ``loc_class``."""
    classes_df = stages.class_table(Study(spark, input_dir))
    return (
        TableStore(spark, output_dir).write("loc_class", classes_df).drop("ruca_desc")
    )


def assign_census_tracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a 2020 tract to every ground-truth position and every candidate.

    Writes ``reference_census`` and one ``<geocoder>_census`` per geocoder.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    write_tasks = {
        name: partial(store.write, name, stages.tract_table(study, source))
        for source, name in stages.TRACT_TABLES.items()
    }
    return union_by_name(run_concurrently(spark, write_tasks).values())


def nearest_tract_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the nearest 2020 tract and its distance for every point that is not in any tract."""
    study = Study(spark, input_dir)
    unmatched_df = stages.find_points_without_tract(study)
    tracts_df = study.layers.areas("tract_2020")
    return with_nearest_area(unmatched_df, "lat", "lon", tracts_df).drop("lat", "lon")


def build_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare every candidate with its location's ground-truth position and tract.

    Writes ``comparison``, including the ground-truth and geocoded points.
    """
    stage_tables = StageTables(Study(spark, input_dir), TableStore(spark, output_dir))
    return stage_tables.write_comparison().selectExpr(*comparison.COLUMNS)


def build_exploration_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the comparison for trusted positions only, excluding ZIP-level matches.

    Writes ``exploration_comparison``.
    """
    exploration_df = Study(spark, input_dir).exploration(tracts=True, classes=True)
    return TableStore(spark, output_dir).write("exploration_comparison", exploration_df)


def build_best_available(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best-tier single-result candidates for each trusted location.

    Reads the stored ``comparison``, building it if needed, and writes ``best_available``.
    """
    stage_tables = StageTables(Study(spark, input_dir), TableStore(spark, output_dir))
    return stage_tables.write_best_available().selectExpr(*comparison.COLUMNS, "tier")


def build_centroid_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the centroid of each location's best geocodes and evaluate its tract. Writes ``centroid``."""
    study = Study(spark, input_dir)
    best_df = comparison.best_available(study.comparison(check=True, tracts=True))
    centroids_df = comparison.centroid_table(best_df, study.layers.tracts)
    return (
        TableStore(spark, output_dir).write("centroid", centroids_df).drop("geometry")
    )


def rebuild_analytic_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the inputs, write every stage in order, and return row and location counts per table.

    After an interruption, rerunning the same command resumes at the first incomplete table.
    """
    tables = StageTables(
        Study(spark, input_dir), TableStore(spark, output_dir)
    ).rebuild()
    count_exprs = {"n_rows": "count(*)", "n_locations": "count(DISTINCT location_id)"}
    return union_by_name(
        df.agg(*aliased_columns(table_name=quoted(name), **count_exprs))
        for name, df in tables.items()
    )


def refresh_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored ``comparison`` with newer geocoder responses from a later run."""
    study = Study(spark, input_dir)
    stage_tables = StageTables(study, TableStore(spark, output_dir))
    responses_df = study.inputs.read("geocoder_responses")
    refreshed_df = updates.refresh_comparison(
        stage_tables.comparison(), responses_df, study.layers.tracts
    )
    return stage_tables.update_comparison(refreshed_df).drop(*POINT_COLUMNS)


def export_comparison_wkb(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the comparison's two point columns as well-known binary (WKB) and return them as read back.

    Writes ``comparison_wkb``.
    """
    comparison_df = comparison.with_point_geometries(
        Study(spark, input_dir).comparison()
    )
    exported_df = TableStore(spark, output_dir).write(
        "comparison_wkb", encode_points(comparison_df, POINT_COLUMNS)
    )
    output_columns = aliased_columns(
        geometry_hex="hex(geometry)",
        geometry_true_hex="hex(geometry_true)",
        lat_gc="geometry_point.lat",
        long_gc="geometry_point.lon",
        lat_true="geometry_true_point.lat",
        long_true="geometry_true_point.lon",
    )
    return decode_points(exported_df, POINT_COLUMNS).select(
        *CANDIDATE_KEY, *output_columns
    )


def exchange_geoparquet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export three stage tables as GeoParquet, read them back, and summarize each geometry column.

    Writes ``comparison_geoparquet``, ``best_available_geoparquet`` and ``centroid_geoparquet`` from
    the stored stages, which are built first if needed.
    """
    store = TableStore(spark, output_dir)
    stage_tables = StageTables(Study(spark, input_dir), store)

    def export_and_summarize(name: str, df: DataFrame) -> DataFrame:
        point_columns = [column for column in POINT_COLUMNS if column in df.columns]
        table = read_geoparquet(
            spark, write_geoparquet(store, f"{name}_geoparquet", df, point_columns)
        )
        return union_by_name(
            compute_point_extent(table.rows, column).select(
                *aliased_columns(
                    table_name=quoted(name), geometry_column=quoted(column)
                ),
                *aliased_columns(
                    is_primary=str(column == table.primary_column),
                    encoding=quoted(encoding),
                ),
                "*",
            )
            for column, encoding in table.encodings.items()
        )

    tables = {
        "comparison": stage_tables.comparison(),
        "best_available": stage_tables.best_available(),
        "centroid": stage_tables.centroid(),
    }
    export_tasks = {
        name: partial(export_and_summarize, name, df) for name, df in tables.items()
    }
    return union_by_name(run_concurrently(spark, export_tasks).values())


def assign_candidate_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute every candidate's tier under each of the four rule sets."""
    return comparison.compute_candidate_tiers(
        Study(spark, input_dir).comparison(tracts=True)
    )
