"""Automatic exponential smoothing for many short series at once (NumPy only).

Additive-error models with no, additive or damped trend and no or additive
season are fitted by a grid search of the smoothing parameters on the one-step
squared error, and the model with the lowest corrected AIC is used (Hyndman and
Athanasopoulos, 2021, chapter 8).  All series and parameter combinations go
through the months in step.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np

GRID = (0.05, 0.15, 0.3, 0.5, 0.7, 0.9)
DAMPING = 0.9
#: Series smoothed together; bounds the memory of the seasonal states.
SMOOTHED = 128


def _smooth(series: Sequence[np.ndarray], alpha: np.ndarray, beta: np.ndarray | None, gamma: np.ndarray | None, m: int,
            phi: float):
    """Squared error and last level, trend and season (each series x combination) of the smoothing recursions.

    The series are sorted by falling length, so those still running are the first ones.
    """
    lengths = np.array([len(y) for y in series])
    y = np.zeros((lengths[0], len(series), 1))
    for at, values in enumerate(series):
        y[:len(values), at, 0] = values
    shape = (len(series), len(alpha))
    level = np.broadcast_to(y[0] if gamma is None else y[:m].mean(axis=0), shape).copy()
    trend = np.zeros(shape)
    if beta is not None:
        trend += ((y[m:2 * m].mean(axis=0) - y[:m].mean(axis=0)) / m if gamma is not None
                  else np.where(lengths[:, None] > 1, y[1] - y[0], 0))
    season = np.zeros((m, *shape))
    if gamma is not None:
        season += y[:m] - y[:m].mean(axis=0)
    sse = np.zeros(shape)
    for t in range(len(y)):
        now = slice(0, int((lengths > t).sum()))
        last, s = level[now] + phi * trend[now], season[t % m, now]
        err = y[t, now] - last - s
        sse[now] += err * err
        level[now] = last + alpha * err
        if beta is not None:
            trend[now] = phi * trend[now] + beta * alpha * err
        if gamma is not None:
            season[t % m, now] += gamma * (1 - alpha) * err
    return sse, level, trend, season


def _forecast(level, trend, season, n, m, phi, h):
    ahead = np.arange(1, h + 1)
    return level + np.cumsum(phi ** ahead) * trend + season[(n + ahead - 1) % m]


def auto_ets(series: Sequence[np.ndarray], h: int = 12, m: int = 12) -> list[tuple[np.ndarray, str, str]]:
    """(forecast of ``h`` steps, label, status) of each zero-filled monthly series.

    A constant series goes on as it is; where no model can be estimated, the
    mean of the last season stands in, marked as a fallback.
    """
    series = [np.asarray(y, dtype=float) for y in series]
    out = [(np.full(h, y[-1]), "constant", "constant") if len(y) and np.ptp(y) == 0
           else (np.full(h, y[-m:].sum() / m), "trailing mean", "fallback") for y in series]
    best = np.full(len(series), np.inf)
    grid = np.array(GRID)
    for trend_kind, seasonal in itertools.product(("N", "A", "Ad"), (False, True)):
        phi = DAMPING if trend_kind == "Ad" else 1.0
        axes = [grid] * (1 + (trend_kind != "N") + seasonal)
        mesh = [a.ravel() for a in np.meshgrid(*axes, indexing="ij")]
        beta, gamma = mesh[1] if trend_kind != "N" else None, mesh[-1] if seasonal else None
        k = 2 + 2 * (beta is not None) + (m if seasonal else 0)
        able = [i for i, y in enumerate(series) if out[i][2] != "constant" and len(y) > max(k + 1, 2 * m + 1 if seasonal else 1)]
        able.sort(key=lambda i: -len(series[i]))
        for rows in (able[i:i + SMOOTHED] for i in range(0, len(able), SMOOTHED)):
            sse, level, trend, season = _smooth([series[i] for i in rows], mesh[0], beta, gamma, m, phi)
            n = np.array([[len(series[i])] for i in rows])
            aicc = n * np.log(np.maximum(sse / n, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
            for at, (i, g) in enumerate(zip(rows, aicc.argmin(axis=1))):
                if aicc[at, g] < best[i]:
                    best[i] = aicc[at, g]
                    ahead = _forecast(level[at, g], trend[at, g], season[:, at, g], len(series[i]), m, phi, h)
                    out[i] = ahead, f"ETS(A,{trend_kind},{'A' if seasonal else 'N'})", "fitted"
    return out
