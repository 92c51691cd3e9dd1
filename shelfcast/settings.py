"""Settings and defaults for the forecasting jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import product
from typing import NamedTuple

TRAIN = "train"
VALIDATION = "validation"
BACKTEST = "backtest"
SCORED_DATASETS = (VALIDATION, BACKTEST)

NAIVE, ARIMA = "naive", "arima"

# Errors and scores that differ by less than this are treated as equal.
TOLERANCE = 1e-9


class SettingsError(ValueError):
    """Raised when settings conflict with each other."""


class Order(NamedTuple):
    """An ARIMA order: autoregressive terms, degree of differencing and moving-average terms."""

    p: int
    d: int
    q: int

    @property
    def label(self) -> str:
        return f"ARIMA({self.p}, {self.d}, {self.q})"


BASE_ORDER = Order(1, 1, 1)
SEARCH_ORDERS = tuple(Order(*order) for order in product(range(3), range(2), range(3)))


@dataclass(frozen=True)
class SplitCutoffs:
    """The last training month and the last validation month; later months form the backtest set."""

    train_end: date = date(2017, 12, 1)
    val_end: date = date(2018, 5, 1)

    def __post_init__(self) -> None:
        if self.val_end < self.train_end:
            raise SettingsError(
                f"val_end {self.val_end} lies before train_end {self.train_end}"
            )


@dataclass(frozen=True)
class ScoreWeights:
    """Weights for combining error metrics into model selection scores.

    ``validation``, ``backtest`` and ``consistency`` weight the two MAEs and their gap in the selection
    score. Any weight on the backtest makes the selected models' backtest error optimistic. ``stability``
    weights the dispersion of an ARIMA order's predictions in the order search.
    """

    validation: float = 0.6
    backtest: float = 0.3
    consistency: float = 0.0
    stability: float = 0.1


@dataclass(frozen=True)
class RefitSettings:
    """Settings for models that are refitted every month.

    With ``skip_first_month``, the training history is the demand before the dataset followed by the
    targets scored so far, which excludes the dataset's first month. Otherwise, the history is all demand
    up to the month in which the forecast is made.
    """

    min_history: int = 8
    log_scale: bool = False
    skip_first_month: bool = True
    max_abs_prediction: float = 1_000_000.0
    max_mae: float = 10_000.0


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for model selection between naive rules and ARIMA orders."""

    cuts: SplitCutoffs = SplitCutoffs()
    weights: ScoreWeights = ScoreWeights()
    refit: RefitSettings = RefitSettings()
    orders: tuple[Order, ...] = SEARCH_ORDERS
    categories: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters and training and test periods for the boosted-tree model.

    Training rows are partitioned by key into ``n_partitions``. Sampling is per partition, so this value
    affects the fitted model, like the seed. Increase it for millions of rows; each tree level is one Spark job.
    """

    n_trees: int = 400
    learning_rate: float = 0.03
    max_depth: int = 4
    min_leaf_rows: int = 3
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    n_partitions: int = 2
    max_bins: int = 255
    seed: int = 42
    train_end: date = date(2018, 2, 1)
    test_start: date = date(2018, 3, 1)
    test_end: date = date(2018, 8, 1)


@dataclass(frozen=True)
class SelectionSettings:
    """Thresholds for selecting the tree model's categories and features."""

    min_mean_demand: float = 50.0
    min_months: int = 9
    max_correlation: float = 0.95
    min_importance_pct: float = 3.0
