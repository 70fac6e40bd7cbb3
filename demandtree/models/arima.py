"""Automatic seasonal ARIMA for many short series at once (stepwise search, NumPy only).

The search follows Hyndman and Khandakar (2008): choose the seasonal
difference from the seasonal strength and the ordinary differences from
repeated KPSS tests, then walk from a few starting models to neighbouring
orders while the corrected AIC improves.  Parameters are estimated by
conditional sum of squares with a Levenberg-Marquardt solver; models whose
AR or MA polynomials have roots near or inside the unit circle are rejected.

All series of a batch walk in step.  Series differ in length and in the orders
they try, yet share every array: shorter ones are padded with zeros in front,
which leaves their residuals as they are, and lags outside an order have the
coefficient zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

KPSS_CRITICAL_5PCT = 0.463        # level-stationarity KPSS test, 5 % level
SEASONAL_STRENGTH_THRESHOLD = 0.64
MAX_P, MAX_Q, MAX_SP, MAX_SQ = 5, 5, 2, 2
ROOT_MARGIN = 1.01
# Rows of the parameter matrix that hold each kind of coefficient.
AR, MA, SAR, SMA, MEAN = slice(0, 5), slice(5, 10), slice(10, 12), slice(12, 14), 14
N_SLOTS = 15
#: Models fitted together; bounds the memory of a batch.
FIT_ROWS = 4096


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    P: int
    D: int
    Q: int
    constant: bool

    def label(self, m: int) -> str:
        seasonal = f"({self.P},{self.D},{self.Q})[{m}]" if (self.P or self.D or self.Q) else ""
        return f"ARIMA({self.p},{self.d},{self.q}){seasonal}" + (" with constant" if self.constant else "")

    def slots(self) -> list[int]:
        """Rows of the parameter matrix that this order estimates."""
        return [*range(self.p), *range(5, 5 + self.q), *range(10, 10 + self.P), *range(12, 12 + self.Q),
                *([MEAN] if self.constant else [])]


@dataclass
class Fit:
    order: Order
    params: np.ndarray
    aicc: float
    sigma2: float


def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a short Newey-West bandwidth."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(3 * math.sqrt(n) / 13)
    var = e @ e / n
    for k in range(1, lags + 1):
        var += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    if var <= 1e-12:
        return 0.0
    return float(s @ s / (n * n * var))


def ndiffs(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    while d < max_d and len(x) > 3 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def seasonal_strength(x: np.ndarray, m: int) -> float:
    """1 - Var(remainder) / Var(season + remainder), from a classical decomposition."""
    n = len(x)
    if n < 2 * m + 1:
        return 0.0
    kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(x, kernel, mode="valid")
    off = m // 2
    detr = x[off:off + len(trend)] - trend
    idx = (np.arange(len(trend)) + off) % m
    means = np.bincount(idx, detr, m) / np.maximum(np.bincount(idx, minlength=m), 1)
    means -= means.mean()
    season = means[idx]
    rem = detr - season
    denom = np.var(season + rem)
    if denom <= 1e-12:
        return 0.0
    return max(0.0, 1.0 - np.var(rem) / denom)


def _residuals(params: np.ndarray, w: np.ndarray, live: np.ndarray, with_ma: Sequence[int], m: int) -> np.ndarray:
    """Conditional residuals, months x variants x models.

    ``params`` is slots x variants x models; ``w`` and ``live`` (1 where the
    series has begun) are months x 1 x models.  Deviations from the mean before
    the first month count as zero, so every order is scored on the same months.
    The first ``with_ma[i]`` models have a moving-average lag of i + 1.
    """
    x = (w - params[MEAN]) * live
    u = x.copy()
    for i, phi in enumerate(params[AR], 1):
        if phi.any():
            u[i:] -= phi * x[:-i]
    e = u.copy()
    for i, phi in enumerate(params[SAR], 1):
        if phi.any():
            e[i * m:] -= phi * u[:-i * m]
    # Both moving averages are undone from the first month on: a season at a time, then month by month.
    if params[SMA].any():
        for start in range(m, len(e), m):
            block = e[start:start + m]
            for i, theta in enumerate(params[SMA], 1):
                if start >= i * m:
                    block -= theta * e[start - i * m:start - i * m + len(block)]
    lags = [(i, n, params[AR.stop + i - 1, :, :n]) for i, n in enumerate(with_ma, 1) if n]
    for t in range(1, len(e) if lags else 0):
        for i, n, theta in lags:
            if i <= t:
                e[t, :, :n] -= theta * e[t - i, :, :n]
    return e


def _stable(coefficients: np.ndarray, season: int = 1) -> np.ndarray:
    """Whether 1 - c1 z - c2 z^2 - ... (lags x models) has all roots, in months, outside the margin."""
    n_lags, n = coefficients.shape
    companion = np.zeros((n, n_lags, n_lags))
    companion[:, 0] = coefficients.T
    companion[:, np.arange(1, n_lags), np.arange(n_lags - 1)] = 1
    return np.abs(np.linalg.eigvals(companion)).max(axis=1) < ROOT_MARGIN ** -season


def _squares(e: np.ndarray) -> np.ndarray:
    total = np.einsum("nvr,nvr->vr", e, e)[0]
    return np.where(np.isfinite(total), total, np.inf)


def _solve(a: np.ndarray, g: np.ndarray, damping: np.ndarray) -> np.ndarray:
    k = np.arange(a.shape[1])
    damped = a.copy()
    # A slot that a model does not use has a zero row, which the added constant keeps solvable.
    damped[:, k, k] += damping[:, None] * (a[:, k, k] + 1e-9) + (a[:, k, k] == 0)
    return np.linalg.solve(damped, -g[:, :, None])[:, :, 0]


def _least_squares(theta: np.ndarray, slots: np.ndarray, w: np.ndarray, live: np.ndarray, qs: np.ndarray, m: int,
                   iters: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters (slots x models) and their sum of squares, by Levenberg-Marquardt with one damping per model.

    ``slots`` is width x models: the rows of ``theta`` to estimate, -1 where an
    order has fewer.  The models are sorted by falling ``qs``.
    """
    def errors(params: np.ndarray, of: np.ndarray) -> np.ndarray:
        return _residuals(params, w[:, None, of], live[:, None, of], [int((qs[of] > i).sum()) for i in range(MAX_Q)], m)

    everything = np.arange(theta.shape[1])
    sse, damping, open_ = _squares(errors(theta[:, None], everything)), np.full(len(everything), 1e-3), everything[(slots >= 0).any(axis=0)]
    width = len(slots)
    for _ in range(iters):
        if not len(open_):
            break
        own, at = slots[:, open_], np.arange(len(open_))
        used = own >= 0
        step = 1e-6 * np.maximum(1.0, np.abs(np.take_along_axis(theta[:, open_], np.maximum(own, 0), axis=0)))
        tried = np.repeat(theta[:, None, open_], width + 1, axis=1)
        for k in range(width):
            tried[own[k, used[k]], k + 1, at[used[k]]] += step[k, used[k]]
        e = errors(tried, open_)
        finite = np.isfinite(e).all(axis=(0, 1))
        open_, e, step = open_[finite], e[:, :, finite], step[:, finite]
        slope = ((e[:, 1:] - e[:, :1]) / step).transpose(2, 1, 0)
        a, g = slope @ slope.transpose(0, 2, 1), (slope @ e[:, 0].T[:, :, None])[:, :, 0]
        waiting, gain = np.arange(len(open_)), np.zeros(len(open_))
        for _ in range(8):
            if not len(waiting):
                break
            of = open_[waiting]
            move = _solve(a[waiting], g[waiting], damping[of]).T
            new = theta[:, of].copy()
            for k in range(width):
                there = slots[k, of] >= 0
                new[slots[k, of[there]], np.nonzero(there)[0]] += move[k, there]
            found = _squares(errors(new[:, None], of))
            better = found < sse[of]
            won = of[better]
            gain[waiting[better]] = (sse[won] - found[better]) / np.maximum(sse[won], 1e-12)
            theta[:, won], sse[won], damping[won] = new[:, better], found[better], np.maximum(damping[won] / 10, 1e-9)
            damping[of[~better]] *= 10
            waiting = waiting[~better]
        open_ = open_[gain >= 1e-5]
    return theta, sse


def fit_orders(series: Sequence[np.ndarray], orders: Sequence[Order], m: int, start_from: Sequence[Fit | None] | None = None,
               iters: int = 30) -> list[Fit | None]:
    """Fit each differenced series to the order at its place; None where it can't be estimated or is unstable.

    ``start_from`` (fitted neighbouring orders) supplies starting values for
    the parameters that both orders share; the others start at zero.
    """
    fits: list[Fit | None] = [None] * len(series)
    near = start_from or fits
    able = [i for i, (w, o) in enumerate(zip(series, orders)) if len(w) > len(o.slots()) + 2]
    able.sort(key=lambda i: -orders[i].q)
    for rows in (able[i:i + FIT_ROWS] for i in range(0, len(able), FIT_ROWS)):
        n, lengths = max(len(series[i]) for i in rows), np.array([len(series[i]) for i in rows])
        w, live = np.zeros((n, len(rows))), (np.arange(n)[:, None] >= n - lengths).astype(float)
        free = [orders[i].slots() for i in rows]
        slots, theta = np.full((max(map(len, free)), len(rows)), -1), np.zeros((N_SLOTS, len(rows)))
        for at, i in enumerate(rows):
            w[n - len(series[i]):, at] = series[i]
            slots[:len(free[at]), at] = free[at]
            if orders[i].constant:
                theta[MEAN, at] = series[i].mean()
            if near[i] is not None:
                shared = [k for k in free[at] if k in near[i].order.slots()]
                theta[shared, at] = near[i].params[shared]
        with np.errstate(all="ignore"):  # explosive coefficients overflow and are ruled out
            theta, sse = _least_squares(theta, slots, w, live, np.array([orders[i].q for i in rows]), m, iters)
        good = np.isfinite(sse)
        sound = np.where(good, theta, 0)
        good &= _stable(sound[AR]) & _stable(-sound[MA]) & _stable(sound[SAR], m) & _stable(-sound[SMA], m)
        k = np.array([len(own) for own in free]) + 1
        sigma2 = np.maximum(sse / lengths, 1e-12)
        room = lengths - k - 1
        aicc = lengths * (np.log(2 * np.pi * sigma2) + 1) + 2 * k + 2 * k * (k + 1) / np.maximum(room, 1)
        for at in np.nonzero(good & (room > 0))[0]:
            fits[rows[at]] = Fit(orders[rows[at]], theta[:, at].copy(), float(aicc[at]), float(sigma2[at]))
    return fits


def difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    z = y.copy()
    for _ in range(D):
        z = z[m:] - z[:-m]
    for _ in range(d):
        z = np.diff(z)
    return z


def forecast_fits(series: Sequence[np.ndarray], fits: Sequence[Fit], m: int, h: int) -> np.ndarray:
    """Forecasts (series x ``h``) of the undifferenced series."""
    if not len(series):
        return np.zeros((0, h))
    parts = [difference(y, f.order.d, f.order.D, m) for y, f in zip(series, fits)]
    n, size = max(map(len, parts)), len(parts)
    w, live = np.zeros((n + h, size)), np.zeros((n + h, size))
    for at, part in enumerate(parts):
        w[n - len(part):n, at], live[n - len(part):, at] = part, 1
    theta = np.stack([f.params for f in fits], axis=1)
    e = np.zeros((n + h, size))
    e[:n] = _residuals(theta[:, None], w[:n, None], live[:n, None], [size] * MAX_Q, m)[:, 0]
    x = (w - theta[MEAN]) * live
    # Products of the short and the seasonal polynomial, one coefficient per lag.
    ar, ma = np.zeros((MAX_P + MAX_SP * m + 1, size)), np.zeros((MAX_Q + MAX_SQ * m + 1, size))
    for out, short, seasonal in ((ar, -theta[AR], -theta[SAR]), (ma, theta[MA], theta[SMA])):
        for j, outer in enumerate([1, *seasonal]):
            for i, inner in enumerate([1, *short]):
                out[j * m + i] += outer * inner
    for t in range(n, n + h):
        back = slice(max(t - len(ar) + 1, 0), t)
        lags = np.arange(t - back.start, 0, -1)
        x[t] = (ma[lags] * e[back]).sum(axis=0) - (ar[lags] * x[back]).sum(axis=0)
    ahead = (x[n:] + theta[MEAN]).T
    out = np.empty((size, h))
    for at, (y, fit) in enumerate(zip(series, fits)):
        # Undo the ordinary, then the seasonal differences.
        levels = [difference(y, i, fit.order.D, m) for i in range(fit.order.d)]
        value = ahead[at]
        for base in reversed(levels):
            value = base[-1] + np.cumsum(value)
        for i in reversed(range(fit.order.D)):
            past = list(difference(y, 0, i, m)[-m:])
            for v in value:
                past.append(v + past[-m])
            value = np.array(past[m:])
        out[at] = value
    return out


def _neighbours(o: Order, allow_const: bool, seasonal: bool) -> Iterator[Order]:
    moves = [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (1, 1, 0, 0), (-1, -1, 0, 0)]
    if seasonal:
        moves += [(0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1), (0, 0, 1, 1), (0, 0, -1, -1)]
    for dp, dq, dP, dQ in moves:
        p, q, P, Q = o.p + dp, o.q + dq, o.P + dP, o.Q + dQ
        if 0 <= p <= MAX_P and 0 <= q <= MAX_Q and 0 <= P <= MAX_SP and 0 <= Q <= MAX_SQ:
            yield Order(p, o.d, q, P, o.D, Q, o.constant)
    if allow_const:
        yield Order(o.p, o.d, o.q, o.P, o.D, o.Q, not o.constant)


class SearchResult:
    """One series on its walk through the orders; ``fit`` is the best model so far."""

    def __init__(self, y: np.ndarray, m: int):
        self.D = 1 if len(y) > 2 * m and seasonal_strength(y, m) >= SEASONAL_STRENGTH_THRESHOLD else 0
        self.d = ndiffs(difference(y, 0, self.D, m)) if len(y) else 0
        self.w = difference(y, self.d, self.D, m)
        self.seasonal, self.allow_const = len(self.w) > 2 * m, self.d + self.D <= 1
        self.fit: Fit | None = None
        self.tried: set[Order] = set()

    @property
    def n_models(self) -> int:
        return len(self.tried)

    def next_orders(self) -> list[Order]:
        """Orders to fit next: the starting models, then the untried neighbours of the best one."""
        if self.tried:
            near = _neighbours(self.fit.order, self.allow_const, self.seasonal) if self.fit else ()
        else:
            s, c = int(self.seasonal), self.allow_const
            near = (Order(p, self.d, q, P, self.D, Q, c) for p, q, P, Q in ((2, 2, s, s), (0, 0, 0, 0), (1, 0, s, 0), (0, 1, 0, s)))
        orders = [o for o in dict.fromkeys(near) if o not in self.tried]
        self.tried.update(orders)
        return orders


def search(series: Sequence[np.ndarray], m: int = 12) -> list[SearchResult]:
    """Stepwise order search by AICc; each step fits all open neighbours of every series together."""
    walks = [SearchResult(y, m) for y in series]
    moving = walks
    while moving:
        trials = [(walk, order) for walk in moving for order in walk.next_orders()]
        fits = fit_orders([walk.w for walk, _ in trials], [order for _, order in trials], m, [walk.fit for walk, _ in trials])
        moved = {}
        for (walk, _), fit in zip(trials, fits):
            if fit is not None and (walk.fit is None or fit.aicc < walk.fit.aicc):
                walk.fit, moved[id(walk)] = fit, walk
        moving = list(moved.values())
    return walks


def auto_arima(series: Sequence[np.ndarray], h: int = 12, m: int = 12) -> list[tuple[np.ndarray, str, str]]:
    """(forecast of ``h`` steps, label, status) of each zero-filled monthly series.

    A constant series goes on as it is.  Where no model can be estimated, as on
    a series of very few months, the mean of the last season stands in, marked
    as a fallback.
    """
    series = [np.asarray(y, dtype=float) for y in series]
    out = [(np.full(h, y[-1]), "constant", "constant") if len(y) and np.ptp(y) == 0
           else (np.full(h, y[-m:].sum() / m), "trailing mean", "fallback") for y in series]
    open_ = [i for i, (_, _, status) in enumerate(out) if status == "fallback"]
    found = [(i, walk.fit) for i, walk in zip(open_, search([series[i] for i in open_], m)) if walk.fit]
    for (i, fit), ahead in zip(found, forecast_fits([series[i] for i, _ in found], [fit for _, fit in found], m, h)):
        if np.all(np.isfinite(ahead)):
            out[i] = ahead, fit.order.label(m), "fitted"
    return out
