"""Standard scaling using the population standard deviation (MLlib uses the sample version)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from volspark.functions.expressions import double, varies
from volspark.runtime import create_small_dataframe

SCALER_SCHEMA = "column_name string, mean double, scale double"


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and scale for standardisation. A constant column has scale 1 and maps to 0."""

    mean: dict[str, float]
    scale: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and scale in one pass. All-null columns are left unscaled."""
        stats = df.selectExpr(
            *(
                f"if({varies(name)}, array(avg({name}), stddev_pop({name})),"
                f" array(coalesce(double(min({name})), 0D), 1D)) AS {name}"
                for name in columns
            )
        ).first()
        return cls(*({name: stats[name][i] for name in columns} for i in (0, 1)))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from the output of ``to_table``."""
        rows = df.collect()
        return cls(
            *(
                {row.column_name: row[stat] for row in rows}
                for stat in ("mean", "scale")
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per fitted column."""
        rows = [(name, self.mean[name], self.scale[name]) for name in self.columns]
        return create_small_dataframe(spark, rows, SCALER_SCHEMA)

    @property
    def columns(self) -> tuple[str, ...]:
        """The fitted columns, in order."""
        return tuple(self.mean)

    def scaled(self, column: str) -> str:
        """Return a SQL expression that standardises ``column``."""
        return (
            f"(({column} - {double(self.mean[column])}) / {double(self.scale[column])})"
        )

    def restored(self, column: str, scaled_expr: str) -> str:
        """Return a SQL expression that inverse-transforms ``scaled_expr`` to the units of ``column``."""
        return f"({scaled_expr} * {double(self.scale[column])} + {double(self.mean[column])})"

    def transform(self, df: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
        """Replace the fitted columns, except those in ``keeping``, with their scaled values."""
        columns_to_scale = set(self.columns) - set(keeping)
        return df.selectExpr(
            *(
                f"{self.scaled(name)} AS {name}" if name in columns_to_scale else name
                for name in df.columns
            )
        )
