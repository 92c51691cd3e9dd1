"""Model selection between the best naive rule and the best ARIMA order for each series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    inline,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.functions.accuracy import METRICS
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.operators import arima, autoregression, naive, scoring
from shelfcast.operators.rows import union_by_name
from shelfcast.operators.scoring import MODEL_COLUMNS, ARIMA_ORDER_COLUMNS, SCORE_KEY
from shelfcast.operators.series import (
    MonthlySeries,
    from_model_scale,
    aggregate_validated_series,
    expanding_window,
    split,
    to_model_scale,
)
from shelfcast.settings import (
    ARIMA,
    BACKTEST,
    BASE_ORDER,
    NAIVE,
    TOLERANCE,
    VALIDATION,
    ExperimentSettings,
    Order,
)
from shelfcast.sources.scratch import checkpoint


def select_best_model(candidates: DataFrame, settings: ExperimentSettings) -> DataFrame:
    """Select each series' ``naive`` candidate unless its ``arima`` one scores better by more than ``TOLERANCE``."""
    naive_scores, arima_scores = (
        scoring.final_scores(col(family), settings.weights) for family in (NAIVE, ARIMA)
    )
    is_arima_better = (
        arima_scores["selection_score"] < naive_scores["selection_score"] - TOLERANCE
    )
    return candidates.select(
        "category",
        when(is_arima_better, ARIMA).otherwise(NAIVE).alias("model_family"),
        when(is_arima_better, col("arima.model"))
        .otherwise(col("naive.model"))
        .alias("model"),
        *[
            when(is_arima_better, arima_scores[name])
            .otherwise(naive_scores[name])
            .alias(name)
            for name in naive_scores
        ],
        col("naive.model").alias("naive_model"),
        col("arima.model").alias("arima_model"),
        naive_scores["selection_score"].alias("naive_score"),
        arima_scores["selection_score"].alias("arima_score"),
    )


def arima_order_columns(label: Column, orders: Sequence[Order]) -> dict[str, Column]:
    """Map a model label to p, d and q columns, which are null if it matches none of ``orders``."""
    entries = [
        lit(part)
        for order in dict.fromkeys(orders)
        for part in (order.label, list(order))
    ]
    order = try_element_at(create_map(*entries), label)
    return {name: order[position] for position, name in enumerate(ARIMA_ORDER_COLUMNS)}


def select_best_ar_or_naive_model(
    series: DataFrame, settings: ExperimentSettings = ExperimentSettings()
) -> DataFrame:
    """Select the best naive or ARIMA(p, 1, 0) model per series, returning the best p as ``ar_p``.

    Scales to a large number of series: it needs one window pass and one aggregation, with no Python UDFs.
    """
    df = naive.add_naive_forecasts(
        split(series, settings.cuts, settings.categories), naive.CANDIDATE_RULES
    )
    ar_metric_exprs = {
        f"order_{order.p}_errors": scoring.candidate_metrics(
            order.label, f"prediction_{order.p}", settings.weights.stability
        )
        for order in autoregression.ORDERS
    }
    metrics = aggregate_validated_series(
        autoregression.add_ar_forecasts(df, settings.refit),
        *naive.rule_candidates(),
        *[column.alias(name) for name, column in ar_metric_exprs.items()],
    )
    candidates = metrics.select(
        "category",
        naive.best_rule().alias(NAIVE),
        scoring.best_candidate(list(ar_metric_exprs)).alias(ARIMA),
    )
    return select_best_model(candidates, settings).withColumn(
        "ar_p", arima_order_columns(col("arima_model"), autoregression.ORDERS)["p"]
    )


def _collect_predictions() -> Column:
    return collect_list(struct("year_month", "actual", "prediction")).alias(
        "predictions"
    )


class ModelSelection:
    """Lazily computed results of one model selection run over gap-free series with a target column."""

    def __init__(
        self, series: DataFrame, settings: ExperimentSettings = ExperimentSettings()
    ):
        self.settings = settings
        self.series = split(series, settings.cuts, settings.categories)

    @cached_property
    def _search(self) -> DataFrame:
        """Grid search results for all ARIMA orders on the validation set."""
        origins = arima.forecast_origins(self.series, self.settings.refit, [VALIDATION])
        return checkpoint(
            self._run(
                origins, arima.explode_orders([*self.settings.orders, BASE_ORDER])
            )
        )

    @cached_property
    def runs(self) -> DataFrame:
        """Scores for each run, with a small array of the underlying ``predictions``.

        The backtest set grows every month, so only each series' top-ranked order and the base order are run on it.
        """
        best_orders = self.ranking.where("rank = 1").select(
            "category", struct("model", *ARIMA_ORDER_COLUMNS).alias("best")
        )
        base_order = expr(arima.order_struct(BASE_ORDER))
        backtest_orders = inline(
            array_distinct(array(coalesce("best", base_order), base_order))
        )
        origins = arima.forecast_origins(self.series, self.settings.refit, [BACKTEST])
        backtest_runs = self._run(
            origins.join(best_orders, "category", "left"), backtest_orders
        )
        naive_runs = scoring.score(
            naive.prediction_log(self.series), _collect_predictions()
        )
        return checkpoint(union_by_name([self._search, backtest_runs, naive_runs]))

    def _run(self, origins: DataFrame, orders: Column) -> DataFrame:
        prediction_log = arima.fit_origins(origins, orders, self.settings.refit)
        return scoring.score_arima_orders(
            prediction_log,
            _collect_predictions(),
            refit=self.settings.refit,
            weights=self.settings.weights,
        )

    @cached_property
    def scores(self) -> DataFrame:
        """Metrics for all naive rules and valid ARIMA runs, per series and dataset."""
        return self.runs.drop("predictions", "n_months")

    @property
    def rule_scores(self) -> DataFrame:
        return self.scores.where(col("model_family") == NAIVE).select(
            *SCORE_KEY, *METRICS
        )

    @property
    def base_scores(self) -> DataFrame:
        """Metrics for the two untuned models: the naive baseline and the base ARIMA order."""
        return self.scores.where(
            col("model").isin(naive.BASELINE, BASE_ORDER.label)
        ).select(*SCORE_KEY, *METRICS)

    @property
    def _is_searched(self) -> Column:
        """Whether the model is in the search grid. The base order is always scored, but selectable only if listed."""
        return col("model").isin([order.label for order in self.settings.orders])

    @property
    def tuned_scores(self) -> DataFrame:
        """Metrics for the non-baseline naive rules, plus validation metrics for the searched ARIMA orders."""
        naive_scores = self.rule_scores.where(col("model") != naive.BASELINE)
        return union_by_name(
            [
                naive_scores,
                self.scores.where(
                    self._is_searched & (col("dataset") == VALIDATION)
                ).drop(*ARIMA_ORDER_COLUMNS),
            ]
        )

    @cached_property
    def ranking(self) -> DataFrame:
        """Valid ARIMA orders from the search grid, ranked within each series."""
        return arima.rank_orders(
            self._search.drop("predictions").where(self._is_searched)
        )

    @cached_property
    def winners(self) -> DataFrame:
        """The best naive rule, best ARIMA order and selected model for each series with validation data."""
        mae = col("mae")
        is_naive = col("model_family") == NAIVE
        backtest_mae = F.max(when(col("dataset") == BACKTEST, mae)).over(
            Window.partitionBy("category", "model")
        )
        scores = self.scores.repartition("category").withColumn(
            "backtest_mae", backtest_mae
        )
        scores = scores.where(col("dataset") == VALIDATION)
        scores = scores.withColumn(
            "lowest", F.min(when(is_naive, mae)).over(Window.partitionBy("category"))
        )

        candidate = struct("model", mae.alias("validation_mae"), "backtest_mae")
        candidates = scores.groupBy("category").agg(
            min_by(
                candidate,
                when(is_naive & (mae <= col("lowest") + TOLERANCE), col("model")),
            ).alias(NAIVE),
            min_by(
                candidate, when(self._is_searched, struct(*arima.search_sort_keys()))
            ).alias(ARIMA),
        )
        return checkpoint(select_best_model(candidates, self.settings))

    @cached_property
    def selection(self) -> DataFrame:
        """Metrics for the selected models, per dataset."""
        score_columns = (
            "naive_score",
            "arima_score",
            "selection_score",
            "consistency_penalty",
        )
        return self.scores.join(self.winners, ["category", *MODEL_COLUMNS]).select(
            *SCORE_KEY, *METRICS, *score_columns
        )

    @cached_property
    def selected_predictions(self) -> DataFrame:
        """Predictions used to compute the metrics in ``selection``."""
        selected_runs = self.runs.join(
            self.winners, ["category", *MODEL_COLUMNS], "left_semi"
        )
        predictions = selected_runs.select(*SCORE_KEY, inline("predictions"))
        return predictions.select(
            "category", "year_month", "dataset", *MODEL_COLUMNS, "actual", "prediction"
        )

    @cached_property
    def coefficients(self) -> DataFrame:
        """Coefficients of each series' best ARIMA order fitted on its full history, whether or not it was selected."""
        best_orders = self.ranking.where("rank = 1")
        return checkpoint(
            arima.coefficients(self.series, best_orders, self.settings.refit.log_scale)
        )

    @cached_property
    def registry(self) -> DataFrame:
        """One row per series with everything needed to forecast without rerunning the search."""
        coefficient_map = map_from_entries(
            sort_array(collect_list(struct("term", "coefficient")))
        )
        coefficients = self.coefficients.groupBy("category").agg(
            coefficient_map.alias("coefficients")
        )
        is_arima = col("model_family") == ARIMA
        return self.winners.join(coefficients, "category", "left").select(
            "category",
            "model_family",
            when(~is_arima, col("model")).alias("rule"),
            *[
                column.alias(name)
                for name, column in arima_order_columns(
                    col("model"), self.settings.orders
                ).items()
            ],
            "selection_score",
            "naive_score",
            lit(self.settings.cuts.train_end).alias("train_end"),
            lit(self.settings.cuts.val_end).alias("val_end"),
            lit(self.settings.refit.log_scale).alias("use_log_transform"),
            "model",
            "naive_model",
            when(is_arima, col("coefficients")).alias("coefficients"),
        )


def forecast_next_month(registry: DataFrame, series: MonthlySeries) -> DataFrame:
    """Apply each registered model to its series' full history, falling back to the last value if the fit fails."""
    df = naive.add_naive_forecasts(
        series.with_target(keep_last=True), naive.CANDIDATE_RULES
    )
    df = df.withColumn(
        "history", collect_list(col("demand").cast("double")).over(expanding_window())
    )
    df = df.where(col("year_month") == lit(series.last_month)).join(
        registry, "category"
    )

    log_scale = col("use_log_transform")
    fit = arima.fit_row_order(
        transform("history", lambda demand: to_model_scale(demand, log_scale))
    )
    df = df.withColumn("by_order", from_model_scale(fit["forecast"][0], log_scale))
    naive_forecast = naive.forecast_for_rule(col("naive_model"))
    arima_forecast = when(col("by_order") < float("inf"), col("by_order"))
    prediction = coalesce(
        when(col("model_family") == ARIMA, arima_forecast).otherwise(naive_forecast),
        "demand",
    )
    return df.select(
        "category",
        add_months("year_month", 1).alias("forecast_month"),
        *MODEL_COLUMNS,
        col("demand").alias("last_demand"),
        naive_forecast.alias("naive_prediction"),
        clip_at_zero(prediction).alias("prediction"),
    )
