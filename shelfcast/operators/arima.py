"""ARIMA forecasts of any order. Each (series, forecast month, order) is a row, so Spark parallelises the fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.accuracy import METRICS, denoised, error_metrics
from shelfcast.functions.arima_fit import fit_arima
from shelfcast.functions.numbers import clip_at_zero, percent
from shelfcast.operators.naive import BASELINE
from shelfcast.operators.rows import add_rank
from shelfcast.operators.scoring import ARIMA_ORDER_COLUMNS
from shelfcast.operators.series import (
    collect_history,
    from_model_scale,
    build_refit_history,
    is_scored,
    series_window,
    expanding_window,
    to_model_scale,
)
from shelfcast.settings import (
    ARIMA,
    BASE_ORDER,
    NAIVE,
    SCORED_DATASETS,
    TRAIN,
    VALIDATION,
    Order,
    RefitSettings,
)

MIN_TRAIN_MONTHS = 6


def search_sort_keys() -> list[Column]:
    """Return the sort keys for the order search: lowest objective first, with ties broken by MAE, RMSE and order."""
    return [
        *map(denoised, ("objective_value", "mae", "rmse")),
        *map(col, ARIMA_ORDER_COLUMNS),
    ]


def order_struct(order: Order) -> str:
    """Return a SQL struct expression with the order's ``model`` label, p, d and q."""
    return f"struct('{order.label}' AS model, {order.p} AS p, {order.d} AS d, {order.q} AS q)"


def explode_orders(orders: Sequence[Order]) -> Column:
    """Return a generator column that emits one row per distinct order, with the fields of ``order_struct``."""
    return inline(expr(f"array({', '.join(map(order_struct, dict.fromkeys(orders)))})"))


def fit_row_order(history: Column) -> Column:
    """Fit an ARIMA model using the row's p, d and q, and forecast one step ahead."""
    return fit_arima(history, *map(col, ARIMA_ORDER_COLUMNS), steps=lit(1))


def rolling_forecasts(
    series: DataFrame, orders: Sequence[Order], refit: RefitSettings = RefitSettings()
) -> DataFrame:
    """Return a prediction log of one-step forecasts, each fitted only on the history available in that month.

    A failed fit yields a null prediction and does not affect other rows.
    """
    return fit_origins(forecast_origins(series, refit), explode_orders(orders), refit)


def forecast_origins(
    series: DataFrame, refit: RefitSettings, datasets: Sequence[str] = SCORED_DATASETS
) -> DataFrame:
    """Return one row per forecast origin month in ``datasets``, with the ``history`` available at that point.

    Histories are sliced from a single array per series and dataset.
    """
    steps = build_refit_history(series, refit).where(col("scored_on").isin(*datasets))
    steps = steps.withColumn(
        "n_known", count("latest").over(expanding_window("scored_on"))
    )
    origin = when(
        col("is_origin"),
        struct("year_month", "dataset", "actual", "last_demand", "n_known"),
    )
    full_histories = steps.groupBy("category", "scored_on").agg(
        array_compact(collect_history(col("latest"))).alias("history"),
        collect_list(origin).alias("origins"),
    )
    origins = full_histories.select("category", inline("origins"), "history")
    return origins.withColumn("history", F.slice("history", 1, col("n_known"))).drop(
        "n_known"
    )


def fit_origins(origins: DataFrame, orders: Column, refit: RefitSettings) -> DataFrame:
    """Fit every order emitted by the ``orders`` generator column to each origin's history.

    Fitting is CPU-heavy but the data is small, so origins are repartitioned across all cores, which also avoids skew
    from long series. The prediction log is partitioned by series and sorted by month so its sums are deterministic.
    """
    n_partitions = origins.sparkSession.sparkContext.defaultParallelism
    fit = col("fit")
    trials = origins.repartition(n_partitions, "category", "year_month").select(
        "*", orders
    )
    forecasts = trials.withColumn("fit", fit_row_order(col("history"))).withColumns(
        {
            "model_family": lit(ARIMA),
            "ar1": get(fit["ar"], 0),
            "ma1": get(fit["ma"], 0),
            "prediction": from_model_scale(fit["forecast"][0], lit(refit.log_scale)),
        }
    )
    return (
        forecasts.drop("history", "fit")
        .repartition("category")
        .sortWithinPartitions("category", "year_month")
    )


def multi_step_forecasts(
    series: DataFrame,
    order: Order = BASE_ORDER,
    min_train_months: int = MIN_TRAIN_MONTHS,
) -> DataFrame:
    """Forecast all months of each dataset from a single fit on the preceding months.

    Every scored row is returned. For series with too few training months, ``fitted`` is false and the
    forecast is null.
    """
    history_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    with_history = series.withColumns(
        {
            "history": collect_list(col("demand").cast("double")).over(history_window),
            "fitted": count_if(col("dataset") == TRAIN).over(history_window)
            >= min_train_months,
        }
    )
    month = struct(
        "year_month", "demand", col("demand_next_month").cast("double").alias("actual")
    )
    datasets = with_history.where(is_scored()).groupBy("category", "dataset", "fitted")
    datasets = datasets.agg(
        min_by("history", "year_month").alias("history"),
        collect_history(month).alias("months"),
    )

    fit = fit_arima(
        when(col("fitted"), col("history")), *map(lit, order), steps=size("months")
    )
    steps = datasets.withColumn("fit", fit).select(
        "*", posexplode("months").alias("position", "month")
    )
    forecast = get("fit.forecast", "position")
    return steps.select(
        "category",
        "month.year_month",
        "dataset",
        (col("position") + 1).alias("step"),
        "month.actual",
        try_element_at("history", lit(-1)).alias("last_demand"),
        get("fit.ar", 0).alias("ar1"),
        get("fit.ma", 0).alias("ma1"),
        forecast.alias("raw_forecast"),
        clip_at_zero(forecast).alias("prediction"),
        "month.demand",
        "fitted",
    )


def compare_to_baseline(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics per series and dataset for the multi-step forecasts and the naive last-value baseline."""
    naive_metrics = error_metrics(col("actual"), col("demand"))
    arima_metrics = error_metrics(col("actual"), col("prediction"))
    is_complete = count("prediction") == count("*")
    return forecasts.groupBy("category", "dataset").agg(
        count("*").alias("n_months"),
        *[naive_metrics[name].alias(f"naive_{name}") for name in METRICS],
        *[
            when(is_complete, arima_metrics[name]).alias(f"arima_{name}")
            for name in METRICS
        ],
    )


def scores_by_model(comparison: DataFrame, order: Order = BASE_ORDER) -> DataFrame:
    """Unpivot the output of ``compare_to_baseline`` to one row per model, dropping rows without error metrics."""
    models = [
        struct(
            lit(model).alias("model"),
            *[col(f"{family}_{name}").alias(name) for name in METRICS],
        )
        for family, model in ((NAIVE, BASELINE), (ARIMA, order.label))
    ]
    return comparison.select("dataset", "category", inline(array(*models))).where(
        col("mae").isNotNull()
    )


def rank_orders(scores: DataFrame) -> DataFrame:
    """Rank each series' valid orders by their validation scores."""
    return add_rank(
        scores.where(col("dataset") == VALIDATION), search_sort_keys(), ["category"]
    )


def build_search_table(
    series: DataFrame, ranking: DataFrame, orders: Sequence[Order]
) -> DataFrame:
    """Return grid search results for every series and order, including failed or skipped fits."""
    grid = (
        series.select("category")
        .distinct()
        .select("category", explode_orders(orders))
        .drop("model")
    )
    return grid.join(ranking, ["category", *ARIMA_ORDER_COLUMNS], "left").select(
        "category",
        *ARIMA_ORDER_COLUMNS,
        col("rank").isNotNull().alias("valid_model"),
        *METRICS,
        "stability_penalty",
        "objective_value",
        "rank",
    )


def coefficients(
    series: DataFrame, selected_orders: DataFrame, log_scale: bool = False
) -> DataFrame:
    """Fit each series' selected order on its full history and return each coefficient with its share of total magnitude."""
    demand = to_model_scale(col("demand").cast("double"), lit(log_scale))
    histories = series.groupBy("category").agg(collect_history(demand).alias("history"))
    fits = histories.join(
        selected_orders.select("category", *ARIMA_ORDER_COLUMNS), "category"
    )
    fits = fits.withColumn("fit", fit_row_order(col("history")))

    def term_struct(name: Column, kind: str, value: Column) -> Column:
        return struct(
            name.alias("term"),
            lit(kind).alias("component_type"),
            value.alias("coefficient"),
        )

    def lag_terms(field: str, kind: str) -> Column:
        return transform(
            f"fit.{field}",
            lambda value, i: term_struct(
                format_string(f"{field}.L%d", i + 1), kind, value
            ),
        )

    terms = concat(
        array(term_struct(lit("const"), "constant", col("fit.level"))),
        lag_terms("ar", "autoregressive"),
        lag_terms("ma", "moving_average"),
        array(term_struct(lit("sigma2"), "variance", col("fit.sigma2"))),
    )
    terms_df = fits.select("category", *ARIMA_ORDER_COLUMNS, inline(terms)).where(
        col("coefficient").isNotNull()
    )
    magnitude = F.abs("coefficient")
    return terms_df.select(
        "category",
        "term",
        *ARIMA_ORDER_COLUMNS,
        "component_type",
        "coefficient",
        magnitude.alias("abs_coefficient"),
        percent(magnitude, F.sum(magnitude).over(Window.partitionBy("category"))).alias(
            "proxy_importance_share_pct"
        ),
    )
