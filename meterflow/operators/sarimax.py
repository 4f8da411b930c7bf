"""Seasonal ARIMA with regressors, fitted per series by conditional least squares.

Model: y_t = b'x_t + u_t with phi(L) Phi(L^s) (1 - L)(1 - L^s) u_t = c + (1 + theta L) e_t,
orders (p, 1, 1)(1, 1, 0, s). Each series becomes one row with its values in
arrays: one value per day, so a row is bounded by the calendar. Tasks take these
rows in batches, as a call for every series would cost more than its fit. The fit
minimises the sum of squared one-step errors with damped Gauss-Newton steps
from a least-squares start; the result is one parameter row per series, with
the tail of the series needed to forecast from its end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.session import ship_package

AR_ORDER, SEASON = 7, 12
MAX_ITER = 40
MAX_REFUSED = 8  # shorter and shorter steps tried before a fit ends
FITTED_TOGETHER, SLOPES_TOGETHER = 256, 16  # the slopes of a few series stay in the processor's cache
ROWS_TOGETHER = 1024
TAIL = 40
MAX_GAP_DAYS = 31  # forecasts reach at most so far past a series' last value before the days asked for


def _diff(a: np.ndarray, s: int) -> np.ndarray:
    d1 = a[1:] - a[:-1]
    return d1[s:] - d1[:-s]


def _start(p: int, s: int) -> int:
    return p + s


MA_BLOCK = 32


def ma_filter(a: np.ndarray, c: float | np.ndarray) -> np.ndarray:
    """e_t = a_t + c * e_{t-1} with e_{-1} = 0 along the last axis, in blocks of ``MA_BLOCK`` steps.

    ``c`` is one number, or one for each entry of the first axis. Inside a block
    the recurrence is a product with a lower-triangular matrix of powers of
    ``c``; only the carry between blocks is sequential.
    """
    if not a.size:
        return np.empty(a.shape)
    c = np.atleast_1d(np.asarray(c, dtype="float64"))
    rows = a.reshape(len(c), -1, a.shape[-1])
    many, each, n = rows.shape
    nb = -(-n // MA_BLOCK)
    padded = np.zeros((many, each, nb * MA_BLOCK))
    padded[..., :n] = rows
    raised = np.cumprod(np.column_stack([np.ones(many), np.repeat(c[:, None], MA_BLOCK, axis=1)]), axis=1)
    k = np.arange(MA_BLOCK)
    lag = k[None, :] - k[:, None]
    powers = np.where(lag >= 0, raised[:, np.maximum(lag, 0)], 0.0)
    within = (padded.reshape(many, each * nb, MA_BLOCK) @ powers).reshape(many, each, nb, MA_BLOCK)
    for b in range(1, nb):
        within[:, :, b] += raised[:, None, 1:] * within[:, :, b - 1, -1:]
    return within.reshape(many, each, -1)[..., :n].reshape(a.shape)


def _lagged(x: np.ndarray, phi: np.ndarray, p: int) -> np.ndarray:
    """phi(L) applied along the last axis of ``x`` (series, columns, steps), from step p on."""
    n = x.shape[-1]
    out = x[..., p:].copy()
    for i in range(1, p + 1):
        out -= phi[:, i - 1, None, None] * x[..., p - i:n - i]
    return out


def _errors(params: np.ndarray, w: np.ndarray, z: np.ndarray, known: np.ndarray, p: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """What the regressors leave of each series (series, steps), and the one-step errors, zero where not ``known``."""
    k = z.shape[1]
    v = w - (params[:, None, :k] @ z)[:, 0]
    seasonal = v[:, s:] - params[:, k + 1 + p, None] * v[:, :-s]
    a = _lagged(seasonal[:, None], params[:, k + 1:k + 1 + p], p)[:, 0] - params[:, k, None]
    return v, ma_filter(a * known, -params[:, k + 2 + p])


def _slopes(params: np.ndarray, v: np.ndarray, z: np.ndarray, e: np.ndarray, known: np.ndarray, p: int, s: int) -> np.ndarray:
    """Derivatives of the one-step errors with respect to every parameter (series, parameters, steps).

    The errors are a fixed linear filter (the MA part) of a, and a is linear in
    the regression coefficients, the constant and each AR coefficient given the
    others, so each row is the MA filter of da/dparam; the MA coefficient's
    row filters the lagged errors.
    """
    k, n = z.shape[1], v.shape[1]
    phi, sphi = params[:, k + 1:k + 1 + p], params[:, k + 1 + p, None]
    da = np.empty((len(v), params.shape[1], n - _start(p, s)))
    da[:, :k] = -_lagged(z[..., s:] - sphi[..., None] * z[..., :-s], phi, p)
    da[:, k] = -1
    seasonal = v[:, s:] - sphi * v[:, :-s]
    for i in range(1, p + 1):
        da[:, k + i] = -seasonal[:, p - i:n - s - i]
    da[:, k + 1 + p] = -_lagged(v[:, None, :-s], phi, p)[:, 0]
    da[:, k + 2 + p, 0] = 0
    da[:, k + 2 + p, 1:] = -e[:, :-1]
    return ma_filter(da * known[:, None], -params[:, k + 2 + p])


def _jacobian(theta_vec: np.ndarray, w: np.ndarray, z: np.ndarray, e: np.ndarray, p: int, s: int) -> np.ndarray:
    """``_slopes`` of one series, a column for each parameter."""
    v = w - z @ theta_vec[:z.shape[1]]
    return _slopes(theta_vec[None], v[None], z.T[None], e[None], np.ones((1, len(e))), p, s)[0].T


def _residuals(theta_vec: np.ndarray, w: np.ndarray, z: np.ndarray, p: int, s: int) -> np.ndarray:
    """One-step errors of one series."""
    if len(w) <= _start(p, s):
        return np.empty(0)
    return _errors(theta_vec[None], w[None], z.T[None], np.ones((1, len(w) - _start(p, s))), p, s)[1][0]


def _first_guess(y: np.ndarray, x: np.ndarray, p: int, s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The differenced series, its differenced regressors and parameters by least squares without the MA part."""
    k = x.shape[1]
    w, z = _diff(y, s), np.column_stack([_diff(x[:, j], s) for j in range(k)]) if k else np.empty((len(y) - s - 1, 0))
    beta0 = np.linalg.lstsq(z, w, rcond=None)[0] if k else np.empty(0)
    v = w - z @ beta0
    t0 = _start(p, s)
    lagged = np.column_stack([np.ones(len(v) - t0)] + [v[t0 - i:len(v) - i] for i in range(1, p + 1)]
                             + [v[t0 - s:len(v) - s]])
    ar0 = np.linalg.lstsq(lagged, v[t0:], rcond=None)[0]
    return w, z, np.concatenate([beta0, ar0, [0.0]])


def _solved(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Solution of every system; NaN for one that has none."""
    try:
        return np.linalg.solve(h, g[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.full(g.shape, np.nan) if len(h) == 1 else np.concatenate([_solved(a[None], b[None]) for a, b in zip(h, g)])


def _side_by_side(differenced: list[tuple[np.ndarray, np.ndarray]], p: int, s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Series and regressors in one array each, all ending at the last step, and which errors are known."""
    many, n, k = len(differenced), max(len(w) for w, _ in differenced), differenced[0][1].shape[1]
    w, z, known = np.zeros((many, n)), np.zeros((many, k, n)), np.zeros((many, n - _start(p, s)))
    for i, (wi, zi) in enumerate(differenced):
        w[i, n - len(wi):], z[i, :, n - len(wi):], known[i, n - len(wi):] = wi, zi.T, 1
    return w, z, known


def _descend(begun: list[tuple[np.ndarray, np.ndarray, np.ndarray]], p: int, s: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parameters, sum of squared errors and last error of every series, by damped Gauss-Newton steps.

    The series end together in one array, each with a step size of its own, and leave it when they are done.
    """
    many = len(begun)
    w, z, known = _side_by_side([(w, z) for w, z, _ in begun], p, s)
    params = np.array([start for _, _, start in begun])
    size = params.shape[1]
    v, e = _errors(params, w, z, known, p, s)
    sse = (e * e).sum(axis=1)
    h, g = np.empty((many, size, size)), np.empty((many, size))
    damping, steps, refused = np.full(many, 1e-3), np.zeros(many, dtype=int), np.zeros(many, dtype=int)
    active, moved = np.arange(many), np.arange(many)
    while len(active):
        for at in range(0, len(moved), SLOPES_TOGETHER):
            some = moved[at:at + SLOPES_TOGETHER]
            slopes = _slopes(params[some], v[some], z[some], e[some], known[some], p, s)
            g[some], h[some] = (slopes @ e[some][..., None])[..., 0], slopes @ slopes.transpose(0, 2, 1)
        steps[moved] += 1
        refused[moved] = 0
        damped = h[active]
        damped[:, range(size), range(size)] += damping[active, None] * (damped[:, range(size), range(size)] + 1e-12)
        tried = params[active] + _solved(damped, -g[active])
        tried[:, -2:] = np.clip(tried[:, -2:], -0.99, 0.99)
        left, errors = _errors(tried, w[active], z[active], known[active], p, s)
        total = (errors * errors).sum(axis=1)
        better = total < sse[active]
        moved, stuck = active[better], active[~better]
        gain = (sse[moved] - total[better]) / np.maximum(sse[moved], 1e-300)
        params[moved], v[moved], e[moved], sse[moved] = tried[better], left[better], errors[better], total[better]
        damping[moved] = np.maximum(damping[moved] / 10, 1e-9)
        damping[stuck] *= 10
        refused[stuck] += 1
        moved = moved[(gain >= 1e-10) & (steps[moved] < MAX_ITER)]
        active = np.concatenate([moved, stuck[refused[stuck] < MAX_REFUSED]])
    return params, sse, e[:, -1]


def fit_many(series: list[tuple[np.ndarray, np.ndarray]], p: int = AR_ORDER, s: int = SEASON) -> list[dict]:
    """Conditional least squares fit of every (values, regressors): parameters and fit statistics.

    Series of like length are fitted together, which takes a fraction of the
    time of one after the other. A series that is too short or can't be fitted
    gets a status, not an error.
    """
    out: list[dict] = [{"status": "too short", "n": len(y)} for y, _ in series]
    begun = {}
    for i, (y, x) in enumerate(series):
        if len(y) >= 2 * (p + s) + x.shape[1] + 3 + p + 2:
            try:
                begun[i] = _first_guess(y, x, p, s)
            except Exception as exc:
                out[i]["status"] = f"failed: {type(exc).__name__}"
    order = sorted(begun, key=lambda i: len(series[i][0]))
    for at in range(0, len(order), FITTED_TOGETHER):
        some = order[at:at + FITTED_TOGETHER]
        with np.errstate(over="ignore", invalid="ignore"):
            found = _descend([begun[i] for i in some], p, s)
        for i, params, sse, last in zip(some, *found):
            m = len(begun[i][0]) - _start(p, s)
            if not sse > 0:
                out[i]["status"] = "failed: ValueError"  # no errors, so no likelihood
                continue
            aic = m * (math.log(2 * math.pi * sse / m) + 1) + 2 * (len(params) + 1)
            out[i] |= {"status": "ok", "params": params, "sigma2": float(sse / m), "sse": float(sse), "aic": aic, "nobs": m,
                       "last_e": float(last)}
    return out


def fit_series(y: np.ndarray, x: np.ndarray, p: int = AR_ORDER, s: int = SEASON) -> dict:
    """``fit_many`` for one series."""
    return fit_many([(y, x)], p, s)[0]


def one_step_in_sample(y: np.ndarray, x: np.ndarray, params: np.ndarray, p: int = AR_ORDER, s: int = SEASON):
    """Fitted one-step predictions (y - e) and residuals e, aligned to the end of the series."""
    k = x.shape[1]
    w, z = _diff(y, s), np.column_stack([_diff(x[:, j], s) for j in range(k)])
    e = _residuals(params, w, z, p, s)
    m = len(e)
    fitted = np.full(len(y), np.nan)
    resid = np.full(len(y), np.nan)
    fitted[len(y) - m:] = y[len(y) - m:] - e
    resid[len(y) - m:] = e
    return fitted, resid


def forecast(y: np.ndarray, x: np.ndarray, params: np.ndarray, x_future: np.ndarray, last_e: float,
             p: int = AR_ORDER, s: int = SEASON) -> np.ndarray:
    """Multi-step forecast from the end of the series with known future regressors."""
    k = x.shape[1]
    beta = params[:k]
    c, *phi, sphi, ma = params[k:].tolist()
    left = y - x @ beta
    u, v = left.tolist(), _diff(left, s).tolist()
    out = []
    for h, effect in enumerate((x_future @ beta).tolist()):
        pred_v = c + sphi * v[-s]
        for i in range(1, p + 1):
            pred_v += phi[i - 1] * (v[-i] - sphi * v[-s - i])
        if h == 0:
            pred_v += ma * last_e
        u_next = pred_v + u[-1] + u[-s] - u[-s - 1]
        v.append(pred_v)
        u.append(u_next)
        out.append(u_next + effect)
    return np.asarray(out)


PARAM_NAMES = ["b_cluster", "b_holiday", "const", *[f"ar_{i}" for i in range(1, AR_ORDER + 1)], "sar_12", "ma_1"]


def model_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(keys + [
        T.StructField("status", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("nobs", T.LongType()),
        *[T.StructField(n, T.DoubleType()) for n in PARAM_NAMES],
        T.StructField("sigma2", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("last_e", T.DoubleType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("tail_y", T.ArrayType(T.DoubleType())),
        T.StructField("tail_x", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])


def as_arrays(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per series: the array of each column in order, and ``days``, the day numbers of its rows."""
    rows = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, *columns))).alias("_rows"))
    return rows.select(*keys, F.transform("_rows", lambda r: F.unix_date(r[order])).alias("days"),
                       *[F.col("_rows")[c].cast("array<double>").alias(c) for c in columns])


def _series_rows(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """``as_arrays`` of the days that have all values; ``df`` may already be such rows."""
    if order not in df.columns:
        return df
    return as_arrays(df.select(*keys, order, *columns).dropna(subset=columns), keys, order, columns)


def as_days(rows: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per day again from the rows of ``as_arrays``."""
    each = rows.select(*keys, F.inline(F.arrays_zip("days", *columns)))
    return each.select(*keys, F.date_from_unix_date("days").alias(order), *columns)


def part_of(rows: DataFrame, columns: list[str], start: Column | int, length: Column) -> DataFrame:
    """``length`` days of every row of ``as_arrays``, from position ``start`` (1 is the first); rows without any are left out.

    Parts are cut from arrays already in order, so no day is sorted or moved again.
    """
    return rows.filter(length > 0).withColumns({c: F.slice(c, start, length) for c in ("days", *columns)})


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, so that what is made from one stays small."""
    for pdf in batches:
        for at in range(0, len(pdf), ROWS_TOGETHER):
            yield pdf[at:at + ROWS_TOGETHER]


def _values(pdf: pd.DataFrame, y: str, xs: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Values and regressors of every row made by ``as_arrays``."""
    return [(np.asarray(row[0], dtype="float64"), np.column_stack(row[1:]).astype("float64")) for row in zip(*[pdf[c] for c in (y, *xs)])]


def _repeated(pdf: pd.DataFrame, keys: list[str], parts: list[dict]) -> pd.DataFrame:
    """The columns of all parts one below the other, each with the keys of its row of ``pdf``."""
    first = next(iter(parts[0]))
    out = pdf[keys].loc[pdf.index.repeat([len(part[first]) for part in parts])].reset_index(drop=True)
    return out.assign(**{name: np.concatenate([part[name] for part in parts]) for name in parts[0]})


def _with_model(rows: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``as_arrays`` with the parameters and tail of their series' model, where one was fitted."""
    fitted = models.filter("status = 'ok'").select(*[F.col(k).alias(f"_{k}") for k in keys], *PARAM_NAMES, "last_e", "tail_y", "tail_x")
    return rows.join(fitted, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])


def fit_fleet(df: DataFrame, keys: list[str], y: str, xs: list[str], order: str = "day") -> DataFrame:
    """One parameter row per series. A series that is too short or fails to fit gets a status, not an error."""
    schema = model_schema([T.StructField(k, df.schema[k].dataType) for k in keys])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few(batches):
            series, rows = _values(pdf, y, xs), []
            for (yv, xv), key, day, fit in zip(series, pdf[keys].itertuples(index=False), pdf["last_day"], fit_many(series)):
                params = fit.get("params", [None] * len(PARAM_NAMES))
                rows.append([*key, fit["status"], len(yv), fit.get("nobs"), *params, fit.get("sigma2"), fit.get("aic"),
                             fit.get("last_e"), day, yv[-TAIL:].tolist(), xv[-TAIL:].tolist()])
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    ship_package(df.sparkSession)
    last = F.date_from_unix_date(F.element_at("days", -1)).alias("last_day")
    return _series_rows(df, keys, order, [y, *xs]).select(*keys, last, y, *xs).mapInPandas(run, schema)


SUMMARY_NAMES = ["weather_cluster", "holiday_ind", "intercept", *[f"ar.L{i}" for i in range(1, AR_ORDER + 1)],
                 "ar.S.L12", "ma.L1", "sigma2"]  # in the order of PARAM_NAMES, then the residual variance


def standard_errors(series: list[tuple[np.ndarray, np.ndarray]], fits: list[dict], p: int = AR_ORDER, s: int = SEASON) -> list[np.ndarray]:
    """Standard errors of every fit, from the inverse information matrix; NaN for parameters that the data cannot tell."""
    out = [np.full(len(SUMMARY_NAMES), np.nan) for _ in fits]
    fitted = sorted((i for i, fit in enumerate(fits) if fit["status"] == "ok"), key=lambda i: len(series[i][0]))
    for at in range(0, len(fitted), SLOPES_TOGETHER):
        some = fitted[at:at + SLOPES_TOGETHER]
        w, z, known = _side_by_side([(_diff(series[i][0], s), _diff(series[i][1], s)) for i in some], p, s)
        params = np.array([fits[i]["params"] for i in some])
        v, e = _errors(params, w, z, known, p, s)
        slopes = _slopes(params, v, z, e, known, p, s)
        for i, products in zip(some, slopes @ slopes.transpose(0, 2, 1)):
            out[i][:-1] = _deviations(products, fits[i]["sigma2"])
            out[i][-1] = fits[i]["sigma2"] * math.sqrt(2 / fits[i]["nobs"])
    return out


def _deviations(products: np.ndarray, sigma2: float) -> np.ndarray:
    """Standard errors of the parameters of one series from the products of its slopes."""
    size = np.sqrt(products.diagonal())
    told = size > 1e-9 * max(size.max(), 1e-300)
    values, vectors = np.linalg.eigh(products[told][:, told] / np.outer(size[told], size[told]))
    flat = values < 1e-10
    variance = (vectors[:, ~flat] ** 2 / values[~flat]).sum(axis=1)
    variance[(vectors[:, flat] ** 2).sum(axis=1) > 1e-6] = np.nan  # takes part in a combination without effect
    out = np.full(len(size), np.nan)
    out[told] = np.sqrt(sigma2 * variance) / size[told]
    return out


def summarise_fleet(df: DataFrame, keys: list[str], y: str, xs: list[str], min_rows: int = 100,
                    order: str = "day") -> DataFrame:
    """Coefficient table per series: estimate, standard error, z, p-value and 95% interval of every parameter.

    Series under ``min_rows`` rows are left out. A series that cannot be fitted
    keeps its rows, with nulls.
    """
    figures = ["estimate", "std_error", "z", "p_value", "ci_low", "ci_high"]
    schema = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keys] + [
        T.StructField("parameter", T.StringType()), *[T.StructField(n, T.DoubleType()) for n in figures]])

    def table(fit: dict, error: np.ndarray) -> dict:
        estimate = error
        if fit["status"] == "ok":
            estimate = np.where(np.isfinite(error), [*fit["params"], fit["sigma2"]], np.nan)
        z = estimate / error
        return {
            "parameter": SUMMARY_NAMES, "estimate": estimate, "std_error": error, "z": z,
            "p_value": [math.erfc(abs(v) / math.sqrt(2)) for v in z],
            "ci_low": estimate - 1.96 * error, "ci_high": estimate + 1.96 * error}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few(batches):
            series = _values(pdf, y, xs)
            fits = fit_many(series)
            yield _repeated(pdf, keys, [table(*each) for each in zip(fits, standard_errors(series, fits))])

    ship_package(df.sparkSession)
    rows = _series_rows(df, keys, order, [y, *xs]).filter(F.size("days") >= min_rows).select(*keys, y, *xs)
    return rows.mapInPandas(run, schema).select(*keys, "parameter", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in figures])


def next_step(models: DataFrame, keys: list[str], xs: list[str]) -> DataFrame:
    """One row per fitted series: ``level``, its forecast one step ahead with all regressors zero, and their coefficients.

    The forecast for other regressor values is the level plus their effects, a
    plain column expression.
    """
    ahead = models.select(*keys, F.date_add("last_day", 1).alias("day"), *[F.lit(0.0).alias(x) for x in xs])
    level = forecast_rows(ahead, models, keys, xs).select(*keys, F.col("forecast").alias("level"))
    return models.select(*keys, "b_cluster", "b_holiday").join(level, keys)


def in_sample(df: DataFrame, models: DataFrame, keys: list[str], y: str, xs: list[str],
              order: str = "day") -> DataFrame:
    """One-step in-sample predictions and residuals of every series that has a model."""
    schema = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keys] + [
        T.StructField("at", T.IntegerType()), T.StructField("actual", T.DoubleType()),
        T.StructField("fitted", T.DoubleType()), T.StructField("residual", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few(batches):
            parts = []
            for days, (yv, xv), params in zip(pdf["days"], _values(pdf, y, xs), pdf[PARAM_NAMES].to_numpy(dtype="float64")):
                fitted, resid = one_step_in_sample(yv, xv, params)
                parts.append({"at": days, "actual": yv, "fitted": fitted, "residual": resid})
            yield _repeated(pdf, keys, parts).dropna(subset="fitted")

    ship_package(df.sparkSession)
    rows = _with_model(_series_rows(df, keys, order, [y, *xs]), models, keys).drop("tail_y", "tail_x", "last_e")
    return rows.mapInPandas(run, schema).select(*keys, F.date_from_unix_date("at").alias(order), "actual", "fitted", "residual")


def forecast_rows(future: DataFrame, models: DataFrame, keys: list[str], xs: list[str],
                  order: str = "day", actual: str | None = None) -> DataFrame:
    """Forecasts for the future rows of each series (known regressors), in order from its end.

    Like the other jobs here it takes a row per day, or the rows of ``as_arrays``.
    Where the column ``actual`` holds what came, it is returned beside the forecast.
    """
    came = [actual] if actual else []
    schema = T.StructType([T.StructField(k, future.schema[k].dataType) for k in keys] + [
        T.StructField("at", T.IntegerType()), T.StructField("step", T.IntegerType()),
        *[T.StructField("actual", T.DoubleType()) for _ in came], T.StructField("forecast", T.DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _few(batches):
            parts = []
            for days, ahead, tail_y, tail_x, last_e, params in zip(
                    pdf["days"], zip(*[pdf[x] for x in xs]), pdf["tail_y"], pdf["tail_x"], pdf["last_e"],
                    pdf[PARAM_NAMES].to_numpy(dtype="float64")):
                found = forecast(np.asarray(tail_y, dtype="float64"), np.array([list(r) for r in tail_x], dtype="float64"), params,
                                 np.column_stack(ahead).astype("float64"), last_e)
                parts.append({"at": days, "step": np.arange(1, len(days) + 1), "forecast": found})
            out = _repeated(pdf, keys, parts)
            yield out.assign(actual=np.concatenate(list(pdf[actual]))) if actual else out

    ship_package(future.sparkSession)
    rows = _with_model(as_arrays(future, keys, order, [*xs, *came]) if order in future.columns else future, models, keys)
    return rows.mapInPandas(run, schema).select(*keys, F.date_from_unix_date("at").alias(order), *schema.fieldNames()[len(keys) + 1:])


def forecast_from_origins(series: DataFrame, origins: DataFrame, keys: list[str], y: str, xs: list[str],
                          future_x: list[float], horizon: int, order: str = "day") -> DataFrame:
    """Forecast the ``horizon`` days after each origin (keys, origin) from what was known by then.

    The model is fitted on the series' rows up to the origin, so later rows
    cannot change a forecast. Days between the last such row and the origin are
    forecast too and passed over; beyond ``MAX_GAP_DAYS`` of them there is no
    forecast. Every future day uses the regressor values ``future_x``. Series
    and their distinct origins are cogrouped by key, so a group is bounded by
    the calendar however many requests share an origin.
    """
    schema = T.StructType([T.StructField(k, series.schema[k].dataType) for k in keys] + [
        T.StructField("date", T.DateType()), T.StructField("step", T.IntegerType()),
        T.StructField("forecast", T.DoubleType())])

    def run(sdf: pd.DataFrame, odf: pd.DataFrame) -> pd.DataFrame:
        out, fits = [], {}
        sdf = sdf.sort_values(order)
        days = sdf[order].to_numpy()
        yv, xv = sdf[y].to_numpy(dtype="float64"), sdf[xs].to_numpy(dtype="float64")
        for row in odf.to_dict("records"):
            origin = row["origin"]
            n = int(sum(day <= origin for day in days))
            gap = (origin - days[n - 1]).days if n else 0
            if n not in fits:
                fits[n] = fit_series(yv[:n], xv[:n])
            if fits[n]["status"] != "ok" or gap > MAX_GAP_DAYS:
                continue
            ahead = forecast(yv[:n], xv[:n], fits[n]["params"], np.tile(future_x, (gap + horizon, 1)), fits[n]["last_e"])
            for step, value in enumerate(ahead[gap:], 1):
                out.append({**{k: row[k] for k in keys}, "date": origin + timedelta(days=step), "step": step,
                            "forecast": float(value)})
        return pd.DataFrame(out, columns=schema.fieldNames())

    slim = series.select(*keys, order, y, *xs).dropna(subset=[y, *xs])
    asked = origins.select(*keys, "origin").dropna().distinct()
    ship_package(slim.sparkSession)
    return slim.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, schema)
