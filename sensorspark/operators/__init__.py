"""Composable ``DataFrame -> DataFrame`` operators.

Modules: ``reshape`` (long and wide layouts), ``timeline`` (resampling, the
rebased clock, tumbling roll-ups, regular grids), ``quality`` (audit,
cleaning, quantiles, winsorizing, sampling), ``analytics`` (the fleet
queries), ``features`` (per-tick features and fills), ``profile``
(distribution tables), ``supervised`` (forecasting tables and splits),
``scaling``, ``metrics``, ``models`` (linear and forest backtests),
``diagnostics`` (ACF, PACF, ADF, STL) and ``sequence`` (the recurrent
forecaster).
"""
