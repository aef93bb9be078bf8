import numpy as np
import pytest

from tests.builders import frame
from tractmark.functions.student import two_sided_quantile
from tractmark.plans.exploration import fit_rating_error_curve, compute_trend_intervals

SCHEMA = "postgis_rating int, degauss_precision string, degauss_score double, gc_diff_m double"
# Published values of Student's t for a two-sided 95% interval, by degrees of freedom.
T_TABLE = {1: 12.706205, 2: 4.302653, 3: 3.182446, 5: 2.570582, 10: 2.228139}
T_TABLE |= {1000: 1.962339, 10_000: 1.960201}


def test_critical_values_match_published_table():
    assert {n: two_sided_quantile(n, 0.95) for n in T_TABLE} == pytest.approx(
        T_TABLE, abs=1e-6
    )


def test_linear_fits_get_ols_band_and_small_samples_get_none(spark):
    rng = np.random.default_rng(3)
    scores = rng.uniform(0.4, 1, 12)
    errors = rng.uniform(1, 900, 12)
    rows = [(None, "range", *pair) for pair in zip(scores, errors)]
    rows += [(None, "street", 0.5, 3.0), (None, "street", 0.6, 4.0)]
    rows += [(rating % 9, None, None, rating + 1.0) for rating in range(29)]
    bands = (
        compute_trend_intervals(frame(spark, rows, SCHEMA))
        .toPandas()
        .sort_values("grid_no")
    )

    linear_band = bands.query("panel == 'degauss range' and error_scale == 'truncated'")
    coefficients, covariance = np.polyfit(scores, errors, 1, cov=True)
    grid = np.vander(np.linspace(scores.min(), scores.max(), 80), 2)
    margin = T_TABLE[10] * np.sqrt(((grid @ covariance) * grid).sum(axis=1))
    expected = np.c_[
        grid[:, 0], grid @ coefficients - margin, grid @ coefficients + margin
    ]
    assert linear_band[["x", "low", "high"]].to_numpy() == pytest.approx(
        expected, abs=1e-3
    )
    assert bands.panel.value_counts().to_dict() == {"degauss range": 160, "postgis": 18}
    assert bands.low.isna().tolist() == (bands.panel == "postgis").tolist()


def test_curve_band_leverages_sum_to_six_model_terms(spark):
    rng = np.random.default_rng(4)
    ratings = rng.geometric(0.06, 10_006) - 1
    errors = 100 + 40 * np.sqrt(ratings) + rng.normal(0, 10, len(ratings))
    df = frame(
        spark,
        [(rating, None, None, error) for rating, error in zip(ratings, errors)],
        SCHEMA,
    )
    band = (
        compute_trend_intervals(df)
        .where("error_scale = 'truncated'")
        .toPandas()
        .sort_values("grid_no")
    )
    curve = (
        fit_rating_error_curve(df)
        .where("error_scale = 'truncated'")
        .sort("postgis_rating")
        .toPandas()
    )
    assert band.fitted.to_numpy() == pytest.approx(curve.fitted.to_numpy())
    assert set(band.n) == {len(ratings)}

    variance = (
        np.square(errors - np.interp(ratings, band.x, band.fitted)).sum() / 10_000
    )
    leverages = (
        np.square((band.high - band.low).to_numpy() / 2 / T_TABLE[10_000]) / variance
    )
    assert leverages @ curve.n.to_numpy() == pytest.approx(6, rel=1e-4)
