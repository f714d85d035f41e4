"""Daily history store. A refresh joins against the last week and rewrites only changed days."""

from pyspark.sql import DataFrame, SparkSession

from volspark.columns import ASSET_KEY, ASSET_DAY_KEY, DATE_COLUMN, PANEL_VALUE_COLUMNS
from volspark.operators.panel import OVERLAP_DAYS, MarketFeeds, extend_history
from volspark.operators.rows import keep_last, aggregate_by
from volspark.runtime import checkpoint
from volspark.sources.tables import PANEL_HISTORY
from volspark.sources.versioned import VersionedTable

_SCHEMA = f"{PANEL_HISTORY.schema}, is_new boolean, refresh_no int"


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the full history, with ``is_new`` flagging rows added by the latest refresh."""
    history = VersionedTable(spark, history_dir, _SCHEMA, day_of=DATE_COLUMN)
    is_new_expr = f"is_new AND refresh_no = {history.version_count() - 1} AS is_new"
    return history.current().selectExpr(
        *ASSET_DAY_KEY, *PANEL_VALUE_COLUMNS, is_new_expr
    )


def refresh_history(
    initial_panel: DataFrame, feeds: MarketFeeds, history_dir: str
) -> DataFrame:
    """Upsert the feeds into the history as a new version and return the full history.

    The cleaned ``initial_panel`` seeds a new history and is not read on later refreshes.
    """
    history = VersionedTable(
        initial_panel.sparkSession, history_dir, _SCHEMA, day_of=DATE_COLUMN
    )
    if version := history.version_count():
        refreshed = extend_history(
            _get_overlap_rows(history), feeds, mark_changes=True
        ).where("is_changed")
        changes = refreshed.selectExpr(
            "* EXCEPT (is_changed)", f"{version} AS refresh_no"
        )
        history.merge(changes, lambda df: keep_last(df, ASSET_DAY_KEY, ["refresh_no"]))
    else:
        full_history = extend_history(
            initial_panel.select(*ASSET_DAY_KEY, *PANEL_VALUE_COLUMNS), feeds
        )
        history.commit(full_history.selectExpr("*", "0 AS refresh_no"))
    return read_history(initial_panel.sparkSession, history_dir)


def _get_overlap_rows(history: VersionedTable) -> DataFrame:
    """Return each asset's last week of rows. Only key columns are scanned for other days."""
    last_days = aggregate_by(
        history.current(), ASSET_KEY, f"max({DATE_COLUMN}) AS last_day"
    )
    dates_expr = (
        f"explode(sequence(last_day - {OVERLAP_DAYS - 1}, last_day)) AS {DATE_COLUMN}"
    )
    overlap_keys = checkpoint(last_days.selectExpr(*ASSET_KEY, dates_expr))
    rows = history.current(history.days_in(overlap_keys)).join(
        overlap_keys, list(ASSET_DAY_KEY), "left_semi"
    )
    return checkpoint(rows.select(*ASSET_DAY_KEY, *PANEL_VALUE_COLUMNS))
