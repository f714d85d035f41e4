"""Search interest from half-year CSV exports and fetched chunks.

Each export and chunk has its own 0 to 100 scale. Values are combined without rescaling.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN
from volspark.functions.dates import parse_iso_date
from volspark.functions.expressions import comma_separated
from volspark.operators.rows import keep_first, aggregate_by
from volspark.runtime import ensure_min_partitions

EXPORT_YEARS = range(2017, 2026)

_LINES = r"split(file_text, r'\r?\n')"
_HAS_TWO_FIELDS = r"line RLIKE r'\A[^,]*, *[0-9]{1,3} *\z'"
_LINE_DATE = parse_iso_date("substring_index(line, ',', 1)")


def _build_export_names_sql(years: Iterable[int]) -> str:
    return comma_separated(f"'{year}_{half}.csv'" for year in years for half in (1, 2))


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports at ``<folder>/asset_id=<id>/<file name>``, one row per file."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS export_id",
        "bigint(asset_id) AS asset_id",
        "_metadata.file_name AS file_name",
        "value AS file_text",
    )


def merge_exports(exports: DataFrame, years: Iterable[int] = EXPORT_YEARS) -> DataFrame:
    """Return one value per asset and day, from the first ``date,value`` line of the earliest file.

    Data lines are matched by pattern, so titles and headers may be in any language.
    """
    source_cols = ("asset_id", "file_name", "export_id")
    lines = (
        ensure_min_partitions(
            exports.where(f"file_name IN ({_build_export_names_sql(years)})")
        )
        .selectExpr(*source_cols, f"posexplode({_LINES}) AS (line_no, line)")
        .where(_HAS_TWO_FIELDS)
        .selectExpr(
            *source_cols,
            "line_no",
            f"{_LINE_DATE} AS {DATE_COLUMN}",
            "try_cast(substring_index(line, ',', -1) AS int) AS trend",
        )
        .where(f"{DATE_COLUMN} IS NOT NULL")
    )
    deduplicated = keep_first(
        lines, ASSET_DAY_KEY, ["file_name", "export_id", "line_no"]
    )
    return deduplicated.select(*ASSET_DAY_KEY, "trend", "file_name")


def skipped_exports(
    exports: DataFrame, years: Iterable[int] = EXPORT_YEARS
) -> DataFrame:
    """List each asset's half-year files that are 'absent' or 'unreadable' (no data lines)."""
    expected_names_sql = _build_export_names_sql(years)
    has_data = (
        f"exists({_LINES}, line -> {_HAS_TWO_FIELDS} AND {_LINE_DATE} IS NOT NULL)"
    )
    files = exports.selectExpr(
        "asset_id",
        f"if(file_name IN ({expected_names_sql}), file_name, NULL) AS expected_name",
        f"{has_data} AS has_data",
    )
    # Both sets are bounded by the number of expected file names.
    files_by_asset = aggregate_by(
        files,
        ASSET_KEY,
        "collect_set(expected_name) AS present",
        "collect_set(if(has_data, expected_name, NULL)) AS readable",
    )
    return files_by_asset.selectExpr(
        "asset_id",
        "present",
        f"explode(array_except(array({expected_names_sql}), readable)) AS file_name",
    ).selectExpr(
        "asset_id",
        "file_name",
        "if(array_contains(present, file_name), 'unreadable', 'absent') AS problem",
    )


def unpivot_keywords(chunks: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Unpivot chunks with one column per search term into ``keyword`` and ``trend`` rows."""
    id_cols = [name for name in chunks.columns if name not in keywords]
    return chunks.unpivot(
        id_cols, [f"`{keyword}`" for keyword in keywords], "keyword", "trend"
    )


def stitch_chunks(chunks: DataFrame) -> DataFrame:
    """Return the values from the earliest and latest chunks covering each asset and day.

    Backfills use ``first_trend`` and refreshes use ``last_trend``. A null in the selected chunk
    is preserved.
    """
    return aggregate_by(
        chunks,
        ASSET_DAY_KEY,
        "min_by(trend, chunk_id) AS first_trend",
        "max_by(trend, chunk_id) AS last_trend",
        "count(DISTINCT chunk_id) AS n_chunks",
    )


def get_latest_trend(chunks: DataFrame) -> DataFrame:
    """Return the most recently fetched search interest per asset and day as ``trend``."""
    return stitch_chunks(chunks).selectExpr(*ASSET_DAY_KEY, "last_trend AS trend")
