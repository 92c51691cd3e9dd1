"""An Arrow UDF that fits an ARIMA model to one short time series per row.

Spark generates one row per combination of series, forecast month and order; this module fits those
rows, vectorised over an Arrow batch. The estimator is conditional least squares (Box and
Jenkins, *Time Series Analysis*, chapter 7). Pure autoregressions are solved directly. Orders with
moving-average terms take Levenberg-Marquardt steps on their partial autocorrelations, which keeps
them stationary and invertible.

Arrays have time on the first axis and series on the second; shorter series are left-padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

FIT_SCHEMA = "level double, ar array<double>, ma array<double>, sigma2 double, forecast array<double>"
_FIT_TYPE = pa.struct(
    {
        "level": pa.float64(),
        "ar": pa.list_(pa.float64()),
        "ma": pa.list_(pa.float64()),
        "sigma2": pa.float64(),
        "forecast": pa.list_(pa.float64()),
    }
)

MAX_PARTIAL_CORRELATION = 0.99
ITERATIONS = 25
_FINITE_DIFFERENCE_STEP = 1e-6


def fit_arima(
    history: Column, p: Column, d: Column, q: Column, steps: Column
) -> Column:
    """Fit ARIMA(p, d, q) to an array of values and forecast ``steps`` periods ahead.

    Returns a ``FIT_SCHEMA`` struct, with the mean ``level`` set only if d is 0. The struct is null if the
    history has at most p + d values or the fit is not finite.
    """
    return arrow_udf(_fit_batch, FIT_SCHEMA)(
        history.cast("array<double>"), p, d, q, steps
    )


def _fit_batch(
    history: pa.Array, p: pa.Array, d: pa.Array, q: pa.Array, steps: pa.Array
) -> pa.Array:
    lengths = pc.list_value_length(history).fill_null(0).to_numpy()
    values = history.flatten().to_numpy(zero_copy_only=False)
    end_offsets = np.cumsum(lengths)
    orders = np.column_stack(
        [component.fill_null(-1).to_numpy() for component in (p, d, q)]
    )
    is_valid = (orders >= 0).all(axis=1) & (lengths > orders[:, 0] + orders[:, 1])
    is_valid[
        np.searchsorted(end_offsets, np.flatnonzero(~np.isfinite(values)), side="right")
    ] = False

    # Rows that cannot be fitted keep index 0, which points to the null fit.
    fits = [pa.nulls(1, _FIT_TYPE)]
    fit_indices = np.zeros(len(history), int)
    for order in np.unique(orders[is_valid], axis=0).tolist():
        rows = np.flatnonzero(is_valid & (orders == order).all(axis=1))
        lags = np.arange(lengths[rows].max(), 0, -1)[:, None]
        padded = np.where(
            lags <= lengths[rows],
            values.take(end_offsets[rows] - lags, mode="clip"),
            np.nan,
        )
        fit_indices[rows] = sum(map(len, fits)) + np.arange(len(rows))
        fits.append(_fit_structs(padded, order, steps.take(rows).to_numpy()))
    return pa.concat_arrays(fits).take(fit_indices)


def _fit_structs(
    padded: np.ndarray, order: list[int], horizons: np.ndarray
) -> pa.Array:
    def to_list_array(matrix: np.ndarray, mask: np.ndarray | bool = True) -> pa.Array:
        mask = np.broadcast_to(mask, matrix.shape)
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), matrix[mask]
        )

    level, ar, ma, sigma2, forecast = fit_order(
        padded, *order, steps=int(horizons.max())
    )
    in_horizon = np.arange(forecast.shape[1]) < horizons[:, None]
    is_finite = (
        np.isfinite(level)
        & np.isfinite(sigma2)
        & (np.isfinite(forecast) | ~in_horizon).all(axis=1)
    )
    level = pa.nulls(len(level), pa.float64()) if order[1] else pa.array(level)
    fields = [
        level,
        to_list_array(ar),
        to_list_array(ma),
        pa.array(sigma2),
        to_list_array(forecast, in_horizon),
    ]
    return pa.StructArray.from_arrays(
        fields, fields=list(_FIT_TYPE), mask=pa.array(~is_finite)
    )


def fit_order(
    values: np.ndarray, p: int, d: int, q: int, steps: int
) -> tuple[np.ndarray, ...]:
    """Return the level, AR and MA coefficients, residual variance and forecasts, each with one row per series."""
    differenced = np.diff(values, d, axis=0)
    is_observed = ~np.isnan(differenced)
    centre = (
        _sum_over_time(np.nan_to_num(differenced)) / is_observed.sum(axis=0) * (d == 0)
    )
    centred = np.nan_to_num(differenced - centre)
    scale = np.ldexp(1.0, np.frexp(np.abs(centred).max(axis=0))[1])
    series = centred / scale

    is_valid = is_observed[: len(series) - p]
    design = np.ones((*is_valid.shape, p + (d == 0)))
    for lag in range(1, p + 1):
        design[..., lag - 1] = series[p - lag : -lag]
    design = design * is_valid[..., None]
    target = series[p:] * is_valid

    coefs, ma = _search(design, target, p, q) if q else _solve_ols(design, target)
    residuals = _compute_residuals(design, target, coefs, ma)
    ar = coefs[:, :p]
    intercept = coefs[:, p:].sum(axis=1)

    forecast = (
        _forecast_series(series, residuals, intercept, ar, ma, steps) * scale + centre
    )
    for diff_order in reversed(range(d)):
        forecast = np.diff(values, diff_order, axis=0)[-1] + np.cumsum(forecast, axis=0)
    # The level is undefined for a fit with a unit root, so fall back to the sample mean.
    mean_reversion = 1 - ar.sum(axis=1)
    level = centre + scale * np.divide(
        intercept,
        mean_reversion,
        out=np.zeros_like(mean_reversion),
        where=np.abs(mean_reversion) > 1e-9,
    )
    return (
        level,
        ar,
        ma,
        _sum_over_time(residuals**2) / is_valid.sum(axis=0) * scale**2,
        forecast.T,
    )


def _sum_over_time(terms):
    """Sum sequentially over time so that a fit does not depend on the other rows in its batch."""
    return sum(terms)


def _normal_equations(design, target):
    """Return X'X and X'y for each series."""
    return _sum_over_time(
        x_t[:, :, None] * x_t[:, None, :] for x_t in design
    ), _sum_over_time(design * target[..., None])


def _solve_ols(design, target):
    """Return the minimum-norm ordinary least squares solution."""
    gram, moments = _normal_equations(design, target)
    coefs = (np.linalg.pinv(gram, 1e-12, hermitian=True) * moments[:, None, :]).sum(
        axis=-1
    )
    return coefs, np.empty((len(coefs), 0))


def _compute_residuals(design, target, coefs, ma):
    """Compute one-step-ahead residuals, assuming pre-sample residuals are 0."""
    residuals = target - sum(
        design[..., term] * coefs[..., term] for term in range(coefs.shape[-1])
    )
    residuals = residuals + np.zeros(ma.shape[:-1])
    for t in range(1, len(residuals)):
        for lag in range(1, min(ma.shape[-1], t) + 1):
            residuals[t] -= ma[..., lag - 1] * residuals[t - lag]
    return residuals


def _pacf_to_coefficients(pacf):
    """Convert partial autocorrelations to the coefficients of a stable polynomial (Durbin-Levinson recursion)."""
    coefs = pacf.copy()
    for lag in range(1, coefs.shape[-1]):
        coefs[..., :lag] -= coefs[..., lag, None] * coefs[..., lag - 1 :: -1]
    return coefs


def _search(design, target, p, q):
    """Minimise the residual sum of squares with Levenberg-Marquardt, starting from a white-noise model."""
    n_series, n_coefs = design.shape[1:]
    n_params = n_coefs + q
    bounds = np.full(n_params, MAX_PARTIAL_CORRELATION)
    bounds[p:n_coefs] = np.inf
    perturbations = np.vstack(
        [np.zeros(n_params), _FINITE_DIFFERENCE_STEP * np.eye(n_params)]
    )

    def to_coefficients(params):
        coefs = np.concatenate(
            [_pacf_to_coefficients(params[..., :p]), params[..., p:n_coefs]], axis=-1
        )
        return coefs, 0.0 - _pacf_to_coefficients(params[..., n_coefs:])

    params, damping = np.zeros((n_series, n_params)), np.full(n_series, 0.1)
    for _ in range(ITERATIONS):
        residuals = _compute_residuals(
            design[:, :, None],
            target[:, :, None],
            *to_coefficients(params[:, None] + perturbations),
        )
        hessian, gradient = _normal_equations(
            (residuals[..., 1:] - residuals[..., :1]) / _FINITE_DIFFERENCE_STEP,
            residuals[..., 0],
        )
        is_free = (np.abs(params) < bounds) | (gradient * params > 0)
        hessian = hessian * is_free[:, :, None] * is_free[:, None, :] + damping[
            :, None, None
        ] * np.eye(n_params)
        candidate = np.clip(
            params - np.linalg.solve(hessian, (gradient * is_free)[..., None])[..., 0],
            -bounds,
            bounds,
        )
        improved = _sum_over_time(
            _compute_residuals(design, target, *to_coefficients(candidate)) ** 2
        ) < _sum_over_time(residuals[..., 0] ** 2)
        params = np.where(improved[:, None], candidate, params)
        damping = np.where(improved, np.maximum(damping / 3, 1e-6), damping * 8)
    return to_coefficients(params)


def _forecast_series(series, residuals, intercept, ar, ma, steps):
    """Forecast recursively, assuming all future residuals are 0."""
    series, residuals = list(series), list(residuals)
    for _ in range(steps):
        terms = [*zip(ar.T, reversed(series)), *zip(ma.T, reversed(residuals))]
        series.append(intercept + sum(coef * value for coef, value in terms))
        residuals.append(0.0)
    return np.array(series[-steps:])
