"""Monthly time series on a common calendar.

All forecasting operators work on long-format tables in which ``category`` identifies the series: a product
category, a product or a seller. A series has one row per month regardless of sales volume, so its windows
are bounded by the calendar length, and they all share one shuffle by ``category``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.times import month_range
from shelfcast.operators.rows import union_by_name
from shelfcast.settings import (
    BACKTEST,
    SCORED_DATASETS,
    TRAIN,
    VALIDATION,
    SplitCutoffs,
    RefitSettings,
)
from shelfcast.sources.schemas import CATEGORY
from shelfcast.sources.scratch import checkpoint

# The name of the only series in a table without categories.
OVERALL = "overall"

# Monthly rows per model-fitting task. The minimum justifies a task; above the maximum, Spark's partitioning suffices.
MIN_ROWS_PER_TASK = 100
MAX_ROWS_PER_TASK = 1_000_000


def series_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by series and any ``extra_keys``, ordered by month."""
    return Window.partitionBy("category", *extra_keys).orderBy("year_month")


def expanding_window(*extra_keys: str) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return series_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def standardise_series_key(monthly: DataFrame, key: str = CATEGORY) -> DataFrame:
    """Rename the ``key`` column to ``category``. If it is missing, treat the table as one overall series."""
    if key in monthly.columns:
        return monthly.withColumnRenamed(key, "category")
    return monthly.withColumn("category", lit(OVERALL))


def spread(series: DataFrame, n_rows: int) -> DataFrame:
    """Repartition series across cores. Spark sizes tasks by bytes, but model fitting is CPU-heavy on little data."""
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    if n_rows > parallelism * MAX_ROWS_PER_TASK:
        return series
    return series.repartition(
        min(parallelism, n_rows // MIN_ROWS_PER_TASK + 1), "category"
    )


@dataclass(frozen=True)
class MonthlySeries:
    """Sparse monthly observations (only months with sales) and the calendar range shared by all series."""

    observed: DataFrame
    first_month: date | None
    last_month: date | None
    n_observed: int

    @classmethod
    def of(
        cls, monthly: DataFrame, key: str = CATEGORY, last_month: date | None = None
    ) -> MonthlySeries:
        """Build series from one row per ``key`` and ``year_month``, ignoring rows after ``last_month``.

        The rows are materialised once here because the calendar range depends on all of them.
        """
        if last_month is not None:
            monthly = monthly.where(col("year_month") <= last_month)
        observed = checkpoint(standardise_series_key(monthly, key))
        return cls(
            observed,
            *observed.agg(
                F.min("year_month"), F.max("year_month"), count("*")
            ).collect()[0],
        )

    def plus(self, deltas: DataFrame, key: str = CATEGORY) -> MonthlySeries:
        """Add incremental demand to existing or new months, which may add series and extend the calendar."""
        dfs = [
            df.select("category", "year_month", "demand")
            for df in (self.observed, standardise_series_key(deltas, key))
        ]
        totals = (
            union_by_name(dfs)
            .groupBy("category", "year_month")
            .agg(F.sum("demand").alias("demand"))
        )
        return MonthlySeries.of(totals, "category")

    def since(self, month: date) -> MonthlySeries:
        """Start the calendar no earlier than ``month``, for models with a limited lookback."""
        if self.first_month is None or month <= self.first_month:
            return self
        return replace(self, first_month=min(month, self.last_month))

    def spread(self) -> MonthlySeries:
        """Repartition the observations for expensive per-series computation."""
        return replace(self, observed=spread(self.observed, self.n_observed))

    def with_target(self, keep_last: bool = False) -> DataFrame:
        """Zero-fill the missing months of every series and add the ``demand_next_month`` target.

        The calendar's last month has no target and is dropped unless ``keep_last`` is set. Each row is
        exploded into the months up to its series' next observation, which avoids joining a calendar grid.
        """
        first, last = (
            lit(month).cast("date") for month in (self.first_month, self.last_month)
        )
        row_month = col("year_month")
        month = col("month")
        window = series_window()
        spans = self.observed.withColumns(
            {
                "start": when(lag(row_month).over(window).isNull(), first).otherwise(
                    greatest(row_month, first)
                ),
                "end": coalesce(add_months(lead(row_month).over(window), -1), last),
                "next_demand": lead("demand").over(window),
            }
        )
        filled = spans.where("start <= end").withColumn(
            "month", explode(month_range(col("start"), col("end")))
        )
        measures = [
            when(month == row_month, col(name)).otherwise(0).alias(name)
            for name in self.observed.columns
            if name not in ("category", "year_month")
        ]
        target = (
            when(month == col("end"), col("next_demand"))
            .when(add_months(month, 1) == row_month, col("demand"))
            .otherwise(0)
        )
        filled = filled if keep_last else filled.where(month < last)
        return filled.select(
            "category",
            month.alias("year_month"),
            *measures,
            target.alias("demand_next_month"),
        )


def split(
    series: DataFrame,
    cutoffs: SplitCutoffs = SplitCutoffs(),
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Assign a ``dataset`` by month (null for rows without a target), optionally filtering to ``categories``."""
    if categories is not None:
        series = series.where(col("category").isin(list(categories)))
    month = col("year_month")
    dataset = (
        when(month <= cutoffs.train_end, TRAIN)
        .when(month <= cutoffs.val_end, VALIDATION)
        .otherwise(BACKTEST)
    )
    dataset = when(col("demand_next_month").isNotNull(), dataset)
    return series.select(
        "category",
        "year_month",
        "demand",
        "demand_next_month",
        dataset.alias("dataset"),
    )


def is_scored() -> Column:
    return col("dataset").isin(*SCORED_DATASETS)


def aggregate_validated_series(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by series, keeping only series that have validation months for model selection."""
    has_validation = bool_or(col("dataset") == VALIDATION).alias("validated")
    return (
        df.groupBy("category")
        .agg(*aggregates, has_validation)
        .where("validated")
        .drop("validated")
    )


def build_refit_history(series: DataFrame, refit: RefitSettings) -> DataFrame:
    """Build the training history for rolling-origin refits, once per scored dataset.

    Each ``scored_on`` group contains the rows up to that dataset's end. A row's history is the non-null
    ``latest`` values up to and including its own, on the model scale. ``is_origin`` flags the forecast
    origins: the rows of the scored dataset itself, provided enough months precede that dataset.
    """
    latest = col("demand").cast("double")
    df = series.where(col("dataset").isNotNull())
    if refit.skip_first_month:
        # Use lagged demand through the scored dataset's first month, and the row's own demand afterwards.
        df = df.withColumn(
            "before", lag(struct("dataset", "demand")).over(series_window())
        )
        latest = when(col("before.dataset") == col("scored_on"), latest).otherwise(
            col("before.demand")
        )
    scored_datasets = when(col("dataset") == BACKTEST, lit([BACKTEST])).otherwise(
        lit(list(SCORED_DATASETS))
    )
    in_scored_dataset = col("dataset") == col("scored_on")
    history = df.withColumn("scored_on", explode(scored_datasets)).withColumns(
        {
            "actual": col("demand_next_month").cast("double"),
            "last_demand": latest,
            "latest": to_model_scale(latest, lit(refit.log_scale)),
        }
    )
    has_min_history = (
        count_if(~in_scored_dataset).over(expanding_window("scored_on"))
        >= refit.min_history
    )
    return history.withColumn("is_origin", in_scored_dataset & has_min_history).drop(
        "before"
    )


def to_model_scale(demand: Column, log_scale: Column) -> Column:
    """Return log1p of demand clipped at 0 if ``log_scale`` is true, otherwise demand unchanged."""
    return when(~log_scale, demand).when(demand < 0, 0.0).otherwise(log1p(demand))


def from_model_scale(value: Column, log_scale: Column) -> Column:
    return when(log_scale, expm1(value)).otherwise(value)


def collect_history(value: Column) -> Column:
    """Aggregate a series' values into an array ordered by month."""
    return sort_array(collect_list(struct("year_month", value.alias("value"))))["value"]
