"""Partial autocorrelation from an autocorrelation sequence."""

from __future__ import annotations

import numpy as np


def durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """phi(k, k) for k = 1..len(acf) from acf(1..K) by the Durbin-Levinson
    recursion (unadjusted Yule-Walker)."""
    r = np.concatenate([[1.0], np.asarray(acf, dtype=float)])
    k_max = len(acf)
    out = np.empty(k_max)
    phi = np.zeros(0)
    for k in range(1, k_max + 1):
        if k == 1:
            a = r[1]
        else:
            num = r[k] - np.dot(phi, r[k - 1 : 0 : -1])
            den = 1.0 - np.dot(phi, r[1:k])
            a = num / den if den != 0 else np.nan
        phi = np.concatenate([phi - a * phi[::-1], [a]])
        out[k - 1] = a
    return out


def autocorrelation(x: np.ndarray, max_lag: int) -> np.ndarray:
    """Autocorrelation of ``x`` at lags 1..min(max_lag, n - 1); NaN for a
    constant series."""
    lags = range(1, min(max_lag, len(x) - 1) + 1)
    if x.min() == x.max():
        return np.full(len(lags), np.nan)
    e = x - x.mean()
    return np.array([e[k:] @ e[:-k] for k in lags]) / (e @ e)
