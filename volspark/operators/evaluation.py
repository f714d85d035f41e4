"""Evaluation metrics and diagnostics for predictions.

Inputs contain the observed value ``actual``, the prediction ``mu`` and, for intervals, its Normal
standard deviation ``sigma``. Metrics are plain aggregates and support groups of any size;
order-dependent operators expect daily series.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.columns import DATE_COLUMN
from volspark.functions import normal
from volspark.functions.dates import half_year_start
from volspark.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    correlation,
    double,
    double_array_literal,
    comma_separated,
    over,
    percent_change,
    sample_std,
    square,
    varies,
)
from volspark.operators.rows import aggregate_by
from volspark.operators.splits import TEST, VALIDATION, filter_splits

METRICS = ("rmse", "mae", "r2")
# Candidate sigma scale factors for calibration: 50 evenly spaced values from 1 to 3.
SIGMA_SCALE_FACTORS = tuple(1 + 2 * step / 49 for step in range(50))
NOMINAL_COVERAGE = Fraction(95, 100)

# Residuals with a range below this differ only by rounding error and are treated as constant.
_CONSTANT_RESIDUAL_TOLERANCE = 1e-12


def error_aggregates(actual: str = "actual", predicted: str = "mu") -> dict[str, str]:
    """Return SQL aggregates for ``rmse``, ``mae`` and ``r2`` (null if actuals are constant)."""
    mse = f"avg({square(f'{actual} - {predicted}')})"
    return {
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({actual} - {predicted}))",
        "r2": f"if({varies(actual)}, 1 - try_divide({mse}, var_pop({actual})), NULL)",
    }


def error_metrics(actual: str = "actual", predicted: str = "mu") -> list[str]:
    """Return aliased SQL expressions for ``n_rows`` and the ``error_aggregates``."""
    aggregates = {"n_rows": "count(*)", **error_aggregates(actual, predicted)}
    return [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]


def normal_aggregates(z: str) -> dict[str, str]:
    """Return SQL aggregates for ``crps``, ``nll`` and 95% ``coverage`` from the z-score ``z``."""
    return {
        "crps": f"avg({normal.crps(z, 'sigma')})",
        "nll": f"avg({normal.log_score(z, 'sigma')})",
        "coverage": f"avg(int(abs({z}) <= {double(normal.Z_95)}))",
    }


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Keep rows that have both an actual value and a prediction."""
    return predictions.where("actual IS NOT NULL AND mu IS NOT NULL")


def point_scores(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics and the correlation between predictions and actuals per group."""
    correlation_expr = f"{correlation('mu', 'actual')} AS correlation"
    return aggregate_by(
        filter_scorable(predictions), keys, *error_metrics(), correlation_expr
    )


def build_leaderboard(
    predictions: DataFrame, keys: Sequence[str], incumbent: str
) -> DataFrame:
    """Rank each group's models by RMSE, with each metric's percent change from the incumbent."""
    scores = aggregate_by(
        filter_scorable(predictions), [*keys, "model_name"], *error_metrics()
    )
    flagged = scores.withColumn("_is_incumbent", F.col("model_name") == incumbent)
    # Round to 12 significant digits so identical predictions tie regardless of summation order.
    rounded_rmse = "double(format_string('%.11e', rmse))"
    return flagged.selectExpr(
        *scores.columns,
        f"rank() {over(keys, [rounded_rmse])} AS place",
        *(
            percent_change(name, f"max(if(_is_incumbent, {name}, NULL)) {over(keys)}")
            + f" AS {name}_change"
            for name in METRICS
        ),
    )


def with_intervals(predictions: DataFrame) -> DataFrame:
    """Add the unclipped ``low_95`` and ``high_95``; both are null unless ``sigma`` is positive."""
    low, high = normal.interval("mu", "if(sigma > 0, sigma, NULL)")
    return predictions.selectExpr("*", f"{low} AS low_95", f"{high} AS high_95")


def normal_scores(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute 95% coverage, negative log-likelihood, CRPS and mean ``sigma`` per group."""
    scorable = filter_scorable(predictions).where("sigma > 0")
    return aggregate_by(
        scorable.selectExpr(*keys, "sigma", "(actual - mu) / sigma AS z"),
        keys,
        "count(*) AS n_rows",
        *(
            f"{normal_aggregates('z')[name]} AS {name}"
            for name in ("coverage", "nll", "crps")
        ),
        "avg(sigma) AS sharpness",
    )


def calibrate(
    predictions: DataFrame,
    keys: Sequence[str],
    factors: Sequence[float] = SIGMA_SCALE_FACTORS,
) -> DataFrame:
    """Select the sigma scale factor whose validation coverage is closest to 95% for each group.

    ``factors`` must be ascending; ties go to the smallest. Coverage is reported for validation and
    test, both ``before`` calibration (at the first factor) and ``after``.
    """
    scorable = filter_splits(
        filter_scorable(predictions).where("sigma > 0"), VALIDATION, TEST
    )
    # Coverage is monotonic in the factor, so counting rows by their first covering factor suffices.
    min_factor_index = " + ".join(
        f"int(miss > half_width * {double(factor)})" for factor in factors
    )
    factor_indices = scorable.selectExpr(
        "*", "abs(actual - mu) AS miss", f"{double(normal.Z_95)} * sigma AS half_width"
    ).selectExpr(*keys, "split_name", f"{min_factor_index} AS needed")
    counts_by_factor = aggregate_by(
        factor_indices,
        [*keys, "needed"],
        *(
            f"count_if(split_name = '{split}') AS {split}"
            for split in (VALIDATION, TEST)
        ),
    )
    groups = aggregate_by(
        counts_by_factor,
        keys,
        "sum(validation) AS n_rows",
        "sum(test) AS n_test",
        "collect_list(struct(needed, validation, test)) AS tallies",
    ).where("n_rows > 0")

    def count_covered(split: str, factor_index: str) -> str:
        return f"aggregate(tallies, 0L, (n, t) -> n + if(t.needed <= {factor_index}, t.{split}, 0))"

    numerator, denominator = NOMINAL_COVERAGE.as_integer_ratio()
    coverage_error = f"abs({denominator} * {count_covered(VALIDATION, 'step')} - {numerator} * n_rows)"
    best_index = (
        f"array_min(transform(sequence(0, {len(factors) - 1}),"
        f" step -> struct({coverage_error} AS distance, step AS step))).step"
    )
    return groups.selectExpr("*", f"{best_index} AS chosen").selectExpr(
        *keys,
        "n_rows",
        f"{double_array_literal(factors)}[chosen] AS factor",
        f"{count_covered(VALIDATION, '0')} / n_rows AS validation_before",
        f"{count_covered(VALIDATION, 'chosen')} / n_rows AS validation_after",
        f"try_divide({count_covered(TEST, '0')}, n_test) AS test_before",
        f"try_divide({count_covered(TEST, 'chosen')}, n_test) AS test_after",
    )


def residual_autocorrelation(
    predictions: DataFrame, keys: Sequence[str], max_lag: int = 40
) -> DataFrame:
    """Compute the residual ``acf`` and Bartlett's 95% ``band`` per daily series and ``lag_no``."""
    series_window = over(keys)
    date_window = over(keys, [DATE_COLUMN])
    lags = range(1, max_lag + 1)
    centred = (
        filter_scorable(predictions)
        .selectExpr(*keys, DATE_COLUMN, "actual - mu AS residual")
        .selectExpr("*", f"residual - avg(residual) {series_window} AS e")
        .selectExpr("*", *(f"lag(e, {lag}) {date_window} AS e_{lag}" for lag in lags))
    )
    sums = aggregate_by(
        centred,
        keys,
        "count(*) AS n",
        "max(residual) - min(residual) AS residual_range",
        "sum(e * e) AS squares",
        f"array({comma_separated(f'sum(e * e_{lag})' for lag in lags)}) AS products",
    )
    prior_acf_square_sum = (
        f"coalesce(sum(acf * acf) {over(keys, ['lag_no'], PRECEDING_ROWS_FRAME)}, 0)"
    )
    band = f"{double(normal.Z_95)} * sqrt((1 + 2 * {prior_acf_square_sum}) / n)"
    return (
        sums.where(f"residual_range >= {double(_CONSTANT_RESIDUAL_TOLERANCE)}")
        .selectExpr(
            *keys, "n", "squares", "posexplode(products) AS (position, product)"
        )
        .where("product IS NOT NULL")
        .selectExpr(*keys, "n", "position + 1 AS lag_no", "product / squares AS acf")
        .selectExpr(*keys, "lag_no", "acf", f"{band} AS band")
        .selectExpr("*", "abs(acf) > band AS is_significant")
    )


def sign_agreement(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the directional accuracy of levels and of row-to-row changes per daily series.

    Volatility is never negative, so only ``change_accuracy`` measures forecast skill.
    """
    date_window = over(keys, [DATE_COLUMN])
    changes = filter_scorable(predictions).selectExpr(
        "*",
        f"mu - lag(mu) {date_window} AS mu_move",
        f"actual - lag(actual) {date_window} AS actual_move",
    )
    return aggregate_by(
        changes,
        keys,
        "count(*) AS n_rows",
        "avg(int(sign(mu) = sign(actual))) AS level_accuracy",
        "avg(int(sign(mu_move) = sign(actual_move))) AS change_accuracy",
    )


def half_year_drift(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure target and RMSE drift from the validation baseline per group and test half-year."""
    bucketed = filter_splits(filter_scorable(predictions), VALIDATION, TEST).selectExpr(
        "*",
        f"if(split_name = '{TEST}', {half_year_start(DATE_COLUMN)}, NULL) AS half_start",
    )
    period_stats = aggregate_by(
        bucketed,
        [*keys, "half_start"],
        *error_metrics(),
        "avg(actual) AS mean_actual",
        f"{sample_std('actual')} AS std_actual",
    )

    def get_baseline(metric: str) -> str:
        return f"max(if(half_start IS NULL, {metric}, NULL)) {over(keys)}"

    target_shift = f"try_divide(mean_actual - {get_baseline('mean_actual')}, {get_baseline('std_actual')})"
    return period_stats.selectExpr(
        *keys,
        "half_start",
        "n_rows",
        "mean_actual",
        "rmse",
        f"{target_shift} AS target_shift",
        f"{percent_change('rmse', get_baseline('rmse'))} AS rmse_change",
    ).where("half_start IS NOT NULL")
