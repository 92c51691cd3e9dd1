"""Rolling ARIMA (0, 1, 0), (1, 1, 0) and (2, 1, 0) forecasts, implemented with window functions.

The least-squares fits need only sums of products of first differences. Running sums provide these for
every forecast origin at once, so monthly refitting takes one pass over each series and no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from shelfcast.operators.series import (
    from_model_scale,
    build_refit_history,
    series_window,
    expanding_window,
)
from shelfcast.settings import Order, RefitSettings

ORDERS = tuple(Order(p, 1, 0) for p in range(3))


def add_ar_forecasts(
    series: DataFrame, refit: RefitSettings = RefitSettings()
) -> DataFrame:
    """Return the scored rows with ``n_history`` and, for each p, ``prediction_p`` and the lag-1 ``coefficient_p``.

    A prediction is null if the history is too short or the fit has no unique solution.
    """
    lag_window = series_window("scored_on")
    history_window = expanding_window("scored_on")
    # change_0 is the most recent first difference; change_1 and change_2 are its first and second lags.
    lagged_values = [F.lag("latest", lag).over(lag_window) for lag in range(4)]
    df = build_refit_history(series, refit)
    df = df.withColumns(
        {
            f"change_{lag}": lagged_values[lag] - lagged_values[lag + 1]
            for lag in range(3)
        }
    )
    diffs = [col(f"change_{lag}") for lag in range(3)]

    def sum_cross_products(i: int, j: int, p: int) -> Column:
        """Return the running sum of ``change_i * change_j`` over rows that have p lagged differences."""
        return F.sum(when(diffs[p].isNotNull(), diffs[i] * diffs[j])).over(
            history_window
        )

    df = df.withColumns(
        {
            "n_history": count("latest").over(history_window).cast("int"),
            "slope": try_divide(
                sum_cross_products(0, 1, p=1), sum_cross_products(1, 1, p=1)
            ),
            **{
                f"s{i}{j}": sum_cross_products(i, j, p=2)
                for i, j in ((0, 1), (0, 2), (1, 1), (1, 2), (2, 2))
            },
        }
    ).where("dataset = scored_on")

    # Solve for the AR(2) coefficients with Cramer's rule, where sij is the sum of change_i * change_j.
    phi1 = expr("try_divide(s01 * s22 - s02 * s12, s11 * s22 - s12 * s12)")
    phi2 = expr("try_divide(s02 * s11 - s01 * s12, s11 * s22 - s12 * s12)")
    fits = [
        (lit(None).cast("double"), lit(0.0)),
        (col("slope"), col("slope") * diffs[0]),
        (phi1, phi1 * diffs[0] + phi2 * diffs[1]),
    ]
    columns = {}
    for p, (coefficient, predicted_diff) in enumerate(fits):
        prediction = from_model_scale(
            col("latest") + predicted_diff, lit(refit.log_scale)
        )
        columns |= {
            f"coefficient_{p}": coefficient,
            f"prediction_{p}": when(col("is_origin"), prediction),
        }
    return df.withColumns(columns)


def rolling_forecasts(
    series: DataFrame, refit: RefitSettings = RefitSettings()
) -> DataFrame:
    """Return one row per AR order p and forecast origin with sufficient history."""
    model_structs = ", ".join(
        f"struct({p} AS p, coefficient_{p} AS coefficient, prediction_{p} AS prediction)"
        for p, _, _ in ORDERS
    )
    origins = add_ar_forecasts(series, refit).where("is_origin")
    return origins.selectExpr(
        "category",
        "year_month",
        "dataset",
        "n_history",
        "actual",
        f"inline(array({model_structs}))",
    )
