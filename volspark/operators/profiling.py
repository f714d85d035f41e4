"""Column profiling for daily series: ranges, outliers, distributions and correlations.

Inputs have one row per key and day and use null for missing values. Each profile shuffles the
table once, by series, and unpivots only after the shuffle.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.functions import normal
from volspark.functions.expressions import correlation, comma_separated, over, varies
from volspark.operators.density import DENSITY_STATS, kernel_density
from volspark.operators.quartiles import (
    EXACT_QUARTILES_SQL,
    IS_HIGH_OUTLIER,
    IS_LOW_OUTLIER,
    aggregate_box_stats,
)
from volspark.operators.rows import aggregate_by, union_all
from volspark.runtime import checkpoint


def unpivot_columns(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **stats: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null ``value``, with its keys and ``column_name``.

    Each entry in ``stats`` is a SQL aggregate template with ``{}`` as the column placeholder. It
    is computed over the whole daily series and repeated on each of that column's output rows.
    """
    window_exprs = [
        f"{template.format(f'double({column})')} {over(keys)} AS _{column}_{name}"
        for column in columns
        for name, template in stats.items()
    ]
    stack_args = comma_separated(
        comma_separated(
            [
                f"'{column}'",
                f"double({column})",
                *(f"_{column}_{name}" for name in stats),
            ]
        )
        for column in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS ({comma_separated(['column_name', 'value', *stats])})"
    return (
        rows.selectExpr("*", *window_exprs)
        .selectExpr(*keys, stack_expr)
        .where("value IS NOT NULL")
    )


def profile_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    **group_aggregates: str,
) -> DataFrame:
    """Report each column's type, row count, null count, min and max for groups of any size.

    ``group_aggregates`` are extra group-level aggregates, repeated on each column's output row.
    """
    dtypes = dict(rows.dtypes)
    stat_structs = comma_separated(
        f"struct('{name}' AS column_name, '{dtypes[name]}' AS column_type, count(*) AS n_rows,"
        f" count(*) - count({name}) AS n_missing, double(min({name})) AS min_value,"
        f" double(max({name})) AS max_value)"
        for name in columns
    )
    extra_exprs = (
        f"{aggregate} AS {name}" for name, aggregate in group_aggregates.items()
    )
    groups = aggregate_by(
        rows, keys, f"array({stat_structs}) AS _columns", *extra_exprs
    )
    return groups.selectExpr(*keys, "inline(_columns)", *group_aggregates)


def value_frequencies(rows: DataFrame, column: str, *aggregates: str) -> DataFrame:
    """Compute ``n_rows``, ``row_share`` of the total and ``aggregates`` per value of ``column``."""
    counts = checkpoint(aggregate_by(rows, [column], "count(*) AS n_rows", *aggregates))
    return counts.withColumn(
        "row_share", F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def count_outliers(
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    z_threshold: float = 3,
) -> DataFrame:
    """Count IQR outliers and z-score outliers beyond ``z_threshold`` per series and column."""
    values = unpivot_columns(
        series,
        keys,
        columns,
        quartiles=EXACT_QUARTILES_SQL,
        mean="avg({})",
        std="stddev_samp({})",
    )
    zscore_outlier_count = f"count_if(abs(value - mean) > {z_threshold} * std)"
    return aggregate_by(
        _unpack_quartiles(values),
        [*keys, "column_name"],
        "count(*) AS n_values",
        "first(q1) AS q1",
        "first(q3) AS q3",
        f"count_if({IS_LOW_OUTLIER} OR {IS_HIGH_OUTLIER}) AS iqr_outliers",
        f"if({varies('value')}, {zscore_outlier_count}, 0) AS zscore_outliers",
    )


def compute_box_stats(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per series and column."""
    values = unpivot_columns(series, keys, columns, quartiles=EXACT_QUARTILES_SQL)
    return aggregate_box_stats(_unpack_quartiles(values), [*keys, "column_name"])


def _unpack_quartiles(values: DataFrame) -> DataFrame:
    return values.selectExpr(
        "*", "quartiles[0] AS q1", "quartiles[1] AS median", "quartiles[2] AS q3"
    )


def compute_histograms(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins per series and column.

    The last bin includes its upper edge. A constant column uses a unit range centred on its value.
    """
    group_keys = [*keys, "column_name"]
    padding = "if(smallest = largest, 0.5D, 0D)"
    binned = (
        unpivot_columns(series, keys, columns, smallest="min({})", largest="max({})")
        .selectExpr(
            *group_keys,
            "value",
            f"smallest - {padding} AS lo",
            f"largest + {padding} AS hi",
        )
        .selectExpr(
            *group_keys,
            "lo",
            f"(hi - lo) / {bins} AS bin_width",
            f"int(least(try_divide({bins} * (value - lo), hi - lo), {bins - 1})) AS bin_no",
        )
    )
    histogram_keys = [*group_keys, "lo", "bin_width"]
    bin_counts = aggregate_by(
        binned, [*histogram_keys, "bin_no"], "count(*) AS n_values"
    )
    count_map = "map_from_entries(collect_list(struct(bin_no, n_values))) AS counts"
    return (
        aggregate_by(bin_counts, histogram_keys, count_map)
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            *group_keys,
            "bin_no",
            "lo + bin_no * bin_width AS bin_low",
            "bin_width",
            "coalesce(counts[bin_no], 0) AS n_values",
        )
    )


def estimate_densities(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Estimate a Gaussian kernel density per series and non-constant column, over its own range."""
    values = unpivot_columns(series, keys, columns, **DENSITY_STATS)
    return kernel_density(values, [*keys, "column_name"], "min_value", "max_value")


def compute_normal_qq_points(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute Normal Q-Q plot points and the fitted line per series and column."""
    group_keys = [*keys, "column_name"]
    group_window = over(group_keys)
    # The medians of uniform order statistics (Filliben, 1975).
    plotting_position = """CASE
        WHEN 2 * place = n + 1 THEN 0.5D
        WHEN place = n THEN pow(0.5D, 1D / n)
        WHEN place = 1 THEN 1 - pow(0.5D, 1D / n)
        ELSE (place - 0.3175D) / (n + 0.365D) END"""
    points = (
        unpivot_columns(series, keys, columns, n="count({})", smallest="min({})")
        .where("n > 1")
        .selectExpr("*", f"bigint(row_number() {over(group_keys, ['value'])}) AS place")
        .selectExpr("*", f"{plotting_position} AS p")
        .selectExpr("*", f"{normal.tail_depth('p')} AS depth")
        .selectExpr("*", f"{normal.quantile('p', 'depth')} AS theoretical")
    )
    # The quantiles are symmetric around 0, so the intercept is the mean. Subtracting the minimum
    # from each value gives a constant column a slope of exactly 0.
    return points.selectExpr(
        *group_keys,
        "place",
        "value AS observed",
        "theoretical",
        f"sum((value - smallest) * theoretical) {group_window}"
        f" / sum(theoretical * theoretical) {group_window} AS slope",
        f"smallest + avg(value - smallest) {group_window} AS intercept",
    )


def compute_correlations(
    rows: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Correlate each column pair over rows where both are non-null, for groups of any size."""
    stack_args = comma_separated(
        f"{index}, double({a}), double({b})" for index, (a, b) in enumerate(pairs)
    )
    pair_values = rows.selectExpr(
        *keys, f"stack({len(pairs)}, {stack_args}) AS (_pair, a, b)"
    ).selectExpr(
        *keys, "_pair", "if(b IS NULL, NULL, a) AS x", "if(a IS NULL, NULL, b) AS y"
    )
    if not keys:
        # Match global aggregate semantics: return a row per pair even if the input is empty.
        placeholders = rows.sparkSession.range(len(pairs), numPartitions=1)
        pair_values = union_all(
            [pair_values, placeholders.selectExpr("int(id) AS _pair")]
        )
    pair_stats = aggregate_by(
        pair_values,
        [*keys, "_pair"],
        "count(x) AS n_pairs",
        f"{correlation('x', 'y')} AS correlation",
    )
    return pair_stats.selectExpr(
        *keys,
        f"array({comma_separated(repr(a) for a, _ in pairs)})[_pair] AS column_a",
        f"array({comma_separated(repr(b) for _, b in pairs)})[_pair] AS column_b",
        "n_pairs",
        "correlation",
    )


def flag_collinear_pairs(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], threshold: float = 0.7
) -> DataFrame:
    """Compute all pairwise correlations; ``is_high`` flags ``abs(correlation) >= threshold``."""
    return compute_correlations(rows, keys, list(combinations(columns, 2))).selectExpr(
        "*", f"coalesce(abs(correlation) >= {threshold}D, false) AS is_high"
    )


def rank_by_correlation(
    rows: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Rank features by descending correlation with each target; ``place`` holds the rank."""
    rank_window = over(["column_b"], ["correlation DESC NULLS LAST", "column_a"])
    return compute_correlations(rows, [], list(product(features, targets))).selectExpr(
        "column_b AS target_name",
        "column_a AS feature_name",
        "correlation",
        "n_pairs AS n_rows",
        f"row_number() {rank_window} AS place",
    )
