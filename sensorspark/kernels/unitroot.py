"""Augmented Dickey-Fuller test with a constant (MacKinnon approximations)."""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) p-value polynomials for the constant-only case:
# coefficients of 1, tau, tau^2 (small p) and 1, tau, tau^2, tau^3 (large p),
# the switch point and the limits beyond which p is 0 or 1.
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
TAU_STAR, TAU_MIN, TAU_MAX = -1.61, -18.83, 2.74

# MacKinnon (2010) critical values for the constant-only case at 1 %, 5 %
# and 10 %: coefficients of 1, 1/nobs, 1/nobs^2, 1/nobs^3.
CRITICAL = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of a Dickey-Fuller statistic (constant, one series)."""
    if tau is None or not np.isfinite(tau):
        return float("nan")
    if tau < TAU_MIN:
        return 0.0
    if tau > TAU_MAX:
        return 1.0
    coef = SMALL_P if tau <= TAU_STAR else LARGE_P
    return normal_cdf(sum(c * tau**i for i, c in enumerate(coef)))


def critical_values(nobs: int) -> dict[str, float]:
    return {k: sum(c / nobs**i for i, c in enumerate(v)) for k, v in CRITICAL.items()}


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, float(resid @ resid), int(rank)


def _design(x: np.ndarray, lags: int):
    """Rows t = lags+1 .. n-1 of dx(t) on [x(t-1), dx(t-1) .. dx(t-lags)]."""
    dx = np.diff(x)
    nobs = len(dx) - lags
    cols = [x[-nobs - 1 : -1]]
    for k in range(1, lags + 1):
        cols.append(dx[lags - k : lags - k + nobs])
    return dx[-nobs:], np.column_stack(cols), nobs


def adf(x: np.ndarray, max_lag: int | None = None, autolag: str | None = "AIC") -> dict:
    """ADF regression of dx(t) on a constant, x(t-1) and p lagged differences.

    With ``autolag='AIC'`` p is chosen among 0..max_lag on the common sample
    of the largest model (max_lag = ceil(12 (n/100)^(1/4)), at most
    n // 2 - 2), then the model is refitted on all usable rows, so
    nobs = n - p - 1. Returns stat, p_value, used_lag, nobs, critical values
    and the best information criterion.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
        max_lag = min(n // 2 - 2, max_lag)
    if max_lag < 0 or n < 4:
        return {}
    ic_best = float("nan")
    lag = max_lag
    if autolag:
        y, xd, nobs = _design(x, max_lag)
        full = np.column_stack([np.ones(nobs), xd])
        best = None
        for k in range(0, max_lag + 1):
            exog = full[:, : k + 2]
            _, ssr, rank = _ols(y, exog)
            if ssr <= 0:
                aic = -np.inf
            else:
                llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
                aic = -2.0 * llf + 2.0 * rank
            if best is None or aic < best[0]:
                best = (aic, k)
        ic_best, lag = best
    y, xd, nobs = _design(x, lag)
    exog = np.column_stack([xd, np.ones(nobs)])
    if nobs - exog.shape[1] <= 0:
        return {}
    beta, ssr, rank = _ols(y, exog)
    if rank < exog.shape[1]:
        return {}
    sigma2 = ssr / (nobs - exog.shape[1])
    cov = sigma2 * np.linalg.inv(exog.T @ exog)
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    stat = beta[0] / se if se and np.isfinite(se) and se > 0 else float("nan")
    crit = critical_values(nobs)
    return {
        "stat": float(stat),
        "p_value": mackinnon_p(stat),
        "used_lag": int(lag),
        "nobs": int(nobs),
        "crit_1pct": crit["1%"],
        "crit_5pct": crit["5%"],
        "crit_10pct": crit["10%"],
        "ic_best": float(ic_best),
    }
