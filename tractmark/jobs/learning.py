"""Jobs that learn ranking rules and models from the comparison. Every fifth location is held out for testing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractmark.concurrency import run_concurrently
from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.operators.joins import union_by_name
from tractmark.plans import band_order, models
from tractmark.plans.band_order import HOLDOUT_CONDITION
from tractmark.plans.candidates import with_tract
from tractmark.plans.comparison import build_comparison
from tractmark.plans.models import LinearModel
from tractmark.plans.study import Study
from tractmark.schemas import CANDIDATE_KEY
from tractmark.sources.scratch import stage
from tractmark.sources.store import TableStore

_FITTERS = {
    "tract_model": models.fit_tract_model,
    "radius_model": models.fit_radius_model,
}


def learn_tier_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the confidence bands by mean error and evaluate the ranking on the holdout set."""
    return band_order.rank_bands_by_mean_error(
        Study(spark, input_dir).exploration(tracts=True)
    )


def greedy_cascade_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order the confidence bands greedily by performance on the locations that earlier bands leave unresolved."""
    return band_order.build_greedy_cascade(
        Study(spark, input_dir).exploration(tracts=True)
    )


def tract_correct_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of the probability that a candidate is in the correct tract. Writes ``tract_model``."""
    examples_df = _build_training_examples(Study(spark, input_dir))
    model = _train("tract_model", examples_df, TableStore(spark, output_dir))
    return examples_df.filter("gc_tract_correct IS NOT NULL").select(
        *CANDIDATE_KEY,
        "held_out",
        "gc_tract_correct",
        *aliased_columns(p_correct=models.p_correct(model)),
    )


def error_radius_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of the radius that contains the true position 90% of the time. Writes ``radius_model``."""
    examples_df = _build_training_examples(Study(spark, input_dir))
    model = _train("radius_model", examples_df, TableStore(spark, output_dir))
    return examples_df.filter("gc_diff_m IS NOT NULL").select(
        *CANDIDATE_KEY,
        "held_out",
        "gc_diff_m",
        *aliased_columns(radius_m=models.radius_m(model)),
    )


def learned_geocode_choice(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each address's geocode by predicted probability instead of by tier. Writes ``tract_model``."""
    examples_df = _build_training_examples(Study(spark, input_dir))
    model = _train("tract_model", examples_df, TableStore(spark, output_dir))
    detail_columns = [
        "n_options",
        "geocoder",
        "result_id",
        "tract_geoid",
        "gc_tract_correct",
    ]
    selected_df = models.select_most_likely_candidate(examples_df, model)
    return selected_df.select(
        "location_id", *aliased_columns(held_out=HOLDOUT_CONDITION), *detail_columns
    )


def score_candidates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a correct-tract probability and an error radius for every candidate, labeled or not.

    Both are null for candidates without coordinates, and the probability is 0 for points outside all
    tracts. The training data includes ZIP-level matches. The models are loaded from the output directory,
    or trained and saved there as ``scoring_tract_model`` and ``scoring_radius_model``. Writes
    ``candidate_scores``.
    """
    study = Study(spark, input_dir)
    store = TableStore(spark, output_dir)
    tracts = study.layers.tracts
    model_tables = {name: f"scoring_{name}" for name in _FITTERS}
    features_df = _build_features(study, with_tract(study.candidates, tracts))
    if not all(map(store.has, model_tables.values())):
        # The features do not depend on ground truth, so training and scoring can share them.
        features_df = stage(features_df)
        truth_df = study.trusted_truth(tracts=True)
        comparison_df = build_comparison(
            truth_df,
            features_df,
            long_replies=study.long_replies,
            carried=list(models.FEATURES),
        )
        labeled_df = comparison_df.filter("NOT failure").select(
            *CANDIDATE_KEY, *models.LABELS, *models.FEATURES
        )
        examples_df = stage(with_columns(labeled_df, held_out=HOLDOUT_CONDITION))
        run_concurrently(
            spark,
            {
                name: partial(_train, name, examples_df, store, model_tables[name])
                for name in model_tables
            },
        )
    saved_models = {
        name: LinearModel.from_table(store.read(table))
        for name, table in model_tables.items()
    }
    score_columns = aliased_columns(
        p_correct=f"if(tract_geoid IS NULL, 0D, {models.p_correct(saved_models['tract_model'])})",
        radius_m=models.radius_m(saved_models["radius_model"]),
    )
    scored_df = features_df.select(*CANDIDATE_KEY, "tract_geoid", *score_columns)
    unscored_df = study.candidates.filter("lat_gc IS NULL").select(*CANDIDATE_KEY)
    return store.write("candidate_scores", union_by_name([scored_df, unscored_df]))


def _build_features(study: Study, candidates_df: DataFrame) -> DataFrame:
    return models.with_features(
        candidates_df, study.layers.areas("tract_2020"), study.long_replies
    )


def _build_training_examples(study: Study) -> DataFrame:
    features_df = _build_features(study, study.exploration(tracts=True)).drop(
        "lat_gc", "long_gc"
    )
    return stage(with_columns(features_df, held_out=HOLDOUT_CONDITION))


def _train(
    name: str, examples: DataFrame, store: TableStore, table: str | None = None
) -> LinearModel:
    model = _FITTERS[name](examples.filter("NOT held_out"))
    store.write(table or name, model.to_table(store.spark))
    return model
