"""Robust linear regression of actual load on forecast load using Huber loss (Huber, 1964).

All countries are fitted together, with one aggregation over the hourly data per iteration. Each iteration scores
a few candidate fits per country, keeps the best, and derives the next candidates from its gradient and Hessian.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY
from wattledger.session import checkpoint_to_shared_dir, materialize_lookup_table

# Weight of outliers in the Hessian. 1 gives an iteratively reweighted least squares (IRLS) step, which
# always lowers the loss. Values near 0 give a Newton step, which reaches the optimum once it is close.
DAMPING_FACTORS = (1.0, 0.2, 0.02, 0.0001)

RELATIVE_TOLERANCE = 1e-8

INVARIANT_COLUMNS = ("country", "hours", "threshold_mw", "centre")


def _select_best_candidates(
    hourly_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the lowest-loss candidate for each country, with its gradient and Hessian terms."""
    terms_df = hourly_df.join(
        materialize_lookup_table(candidates_df), "country"
    ).selectExpr(
        "*",
        "forecast_mw - centre as x",
        "actual_mw - (intercept_mw + slope * forecast_mw) as residual",
        "greatest(least(residual, threshold_mw), -threshold_mw) as pull",
        "double(pull = residual) as inside",
        "if(pull = residual, 0, pull / residual) as outside",
    )
    powers = ("1", "x", "x * x")
    agg_exprs = [
        "avg(pull * (residual - pull / 2)) as mean_loss",
        *(f"avg(pull * {x}) as pull_{n}" for n, x in enumerate(powers[:2])),
        *(
            f"avg({w} * {x}) as {w}_{n}"
            for w in ("inside", "outside")
            for n, x in enumerate(powers)
        ),
    ]
    scored_df = terms_df.groupBy(candidates_df.columns).agg(*map(F.expr, agg_exprs))
    best_fit = F.min_by(F.struct("*"), F.struct("mean_loss", "slope", "intercept_mw"))
    return scored_df.groupBy(*COUNTRY_KEY).agg(best_fit.alias("best")).select("best.*")


def _generate_next_candidates(fits_df: DataFrame) -> DataFrame:
    """Generate one candidate per fit and damping factor, unless every expected improvement is negligible.

    A fit that does not improve on the previous iteration has reached the limit of floating-point precision.
    """
    expected_gain = F.max(F.expr("lift * pull_0 + tilt * pull_1")).over(
        Window.partitionBy(*COUNTRY_KEY)
    )
    return (
        fits_df.withColumn("damping", F.explode(F.lit(list(DAMPING_FACTORS))))
        .selectExpr(
            "*", *(f"inside_{n} + damping * outside_{n} as curve_{n}" for n in range(3))
        )
        .selectExpr(
            "*",
            "curve_0 * curve_2 - curve_1 * curve_1 as determinant",
            "try_divide(curve_2 * pull_0 - curve_1 * pull_1, determinant) as lift",
            "try_divide(curve_0 * pull_1 - curve_1 * pull_0, determinant) as tilt",
        )
        .withColumn("promised", expected_gain)
        .filter(
            f"promised > {RELATIVE_TOLERANCE} * mean_loss and mean_loss < earlier_loss"
            f" and mean_loss > pow({RELATIVE_TOLERANCE} * threshold_mw, 2)"
        )
        .selectExpr(
            *INVARIANT_COLUMNS,
            "intercept_mw + lift - tilt * centre as intercept_mw",
            "slope + tilt as slope",
            "mean_loss as earlier_loss",
        )
    )


def fit_huber_regression(
    accuracy_df: DataFrame, threshold_ratio: float = 0.03, min_hours: int = 48
) -> DataFrame:
    """Fit a Huber regression per country and return it with the baseline loss of the published forecast.

    Residuals beyond ``threshold_ratio`` times the mean load are penalised linearly rather than quadratically.
    """
    hourly_df = checkpoint_to_shared_dir(
        accuracy_df.select(*COUNTRY_KEY, "actual_mw", "forecast_mw").dropna()
    )
    baseline_df = (
        hourly_df.groupBy(*COUNTRY_KEY)
        .agg(
            F.count("*").alias("hours"),
            (threshold_ratio * F.avg(F.abs("actual_mw"))).alias("threshold_mw"),
            F.avg("forecast_mw").alias("centre"),
            F.expr("min(forecast_mw) < max(forecast_mw) as varies"),
        )
        .filter(f"hours >= {min_hours} and varies and threshold_mw > 0")
        .selectExpr(
            *INVARIANT_COLUMNS,
            "0D as intercept_mw",
            "1D as slope",
            "double('infinity') as earlier_loss",
        )
    )
    fits_df = checkpoint_to_shared_dir(_select_best_candidates(hourly_df, baseline_df))
    all_fits_df = fits_df.withColumn("plain_loss", F.col("mean_loss"))
    while not (candidates_df := _generate_next_candidates(fits_df)).isEmpty():
        fits_df = checkpoint_to_shared_dir(
            _select_best_candidates(hourly_df, candidates_df)
        )
        all_fits_df = all_fits_df.unionByName(fits_df, allowMissingColumns=True)

    best_fit = F.min(F.struct("mean_loss", "intercept_mw", "slope")).alias("best")
    return (
        all_fits_df.groupBy(*INVARIANT_COLUMNS)
        .agg(best_fit, F.max("plain_loss").alias("plain_loss"))
        .select(
            *INVARIANT_COLUMNS[:3],
            "best.intercept_mw",
            "best.slope",
            "best.mean_loss",
            "plain_loss",
        )
    )
