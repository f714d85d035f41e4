"""Jobs that use the published models for request serving, batch scoring and feature attribution."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_DAY_KEY, FEATURES
from volspark.functions.expressions import comma_separated, over
from volspark.ml.families import explain
from volspark.ml.regimes import Regimes
from volspark.ml.serving import (
    serve_requests,
    build_request_inputs,
    with_served_predictions,
)
from volspark.operators.panel import MarketFeeds
from volspark.operators.rows import aggregate_by, union_all
from volspark.plans.inputs import (
    feature_rows,
    load_market_feeds,
    load_model_bundles,
    load_published_regimes,
    load_partitioned_feeds,
)
from volspark.runtime import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    parallel_map,
)
from volspark.sources.bundles import (
    FORECAST,
    NOWCAST_POINT,
    PREDICTORS,
    REGIMES,
    SERVED_MODELS,
    load_latest_bundles,
)
from volspark.sources.files import write_summary
from volspark.sources.tables import MODEL_BUNDLES, REPORT_REQUESTS


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for each request, or the reason it cannot be served.

    Inputs are computed from the asset's bars in the 90 days before the requested date, with missing
    values filled with 0. ``outcome`` is 'ok', 'bad_date' or 'no_data'.
    """
    requests = REPORT_REQUESTS.raw(spark, data_dir)
    feeds, regimes = run_concurrently(
        lambda: load_market_feeds(spark, data_dir, requests),
        lambda: load_published_regimes(spark, data_dir),
    )
    return build_request_inputs(requests, feeds, regimes)


def volatility_report(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Return the volatility nowcast and next-day forecast for each request, with 95% intervals.

    A request that cannot be served yields one row with the reason. The latest models are loaded
    from ``model_dir``, and bars and search interest from the monthly partitions in ``feeds_dir``.
    If either directory is omitted, those inputs are read from ``data_dir``.
    """
    bundles = load_model_bundles(spark, data_dir, model_dir)
    requests = REPORT_REQUESTS.raw(spark, data_dir)

    def read_feeds() -> MarketFeeds:
        if feeds_dir:
            return load_partitioned_feeds(spark, data_dir, feeds_dir, requests)
        return load_market_feeds(spark, data_dir, requests)

    feeds, latest_bundles = run_concurrently(
        read_feeds, lambda: load_latest_bundles(bundles, SERVED_MODELS)
    )
    return serve_requests(requests, feeds, latest_bundles)


def bundle_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table with the three published predictors in a single pass."""
    bundles = load_latest_bundles(MODEL_BUNDLES.raw(spark, data_dir), PREDICTORS)
    stack_args = comma_separated(
        f"'{name}', {name}.mu, {name}.sigma" for name in bundles
    )
    return (
        with_served_predictions(feature_rows(spark, data_dir), bundles)
        .selectExpr(
            *ASSET_DAY_KEY,
            f"stack({len(bundles)}, {stack_args}) AS (model_name, mu, sigma)",
        )
        .select("model_name", *ASSET_DAY_KEY, "mu", "sigma")
    )


def prediction_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Attribute each nowcast and forecast of the published models to the ten features.

    Contributions are exact Shapley values with all asset-days as the background dataset, and sum to
    the prediction minus the mean prediction. ``feature_ranking.json`` ranks each model's features
    by mean absolute contribution. All model families are supported. The latest models and regimes
    are loaded from ``model_dir``, or from ``data_dir`` if it is omitted.
    """
    model_names = (NOWCAST_POINT, FORECAST)
    base_features = [feature for feature in FEATURES if feature != "cluster"]
    features_df, latest_bundles = run_concurrently(
        lambda: feature_rows(spark, data_dir, base_features, reread=True),
        lambda: load_latest_bundles(
            load_model_bundles(spark, data_dir, model_dir), [REGIMES, *model_names]
        ),
    )
    clustered_df = Regimes.from_bundle(latest_bundles[REGIMES]).assign(features_df)

    def compute_attributions(name: str) -> DataFrame:
        return explain(latest_bundles[name], clustered_df, FEATURES).selectExpr(
            f"'{name}' AS model_name",
            *ASSET_DAY_KEY,
            "mu",
            "base_value",
            "contributions",
        )

    attributions = checkpoint(
        union_all(parallel_map(compute_attributions, model_names))
    )
    importance_exprs = (
        f"avg(abs(contributions[{index}])) AS {name}"
        for index, name in enumerate(FEATURES)
    )
    ranking = (
        aggregate_by(attributions, ["model_name"], *importance_exprs)
        .unpivot("model_name", list(FEATURES), "feature", "mean_contribution")
        .selectExpr(
            "*", f"rank() {over(['model_name'], ['mean_contribution DESC'])} AS place"
        )
    )
    write_summary(ranking, f"{resolve_output_dir(spark, out_dir)}/feature_ranking.json")
    return attributions
