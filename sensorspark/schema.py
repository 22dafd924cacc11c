"""Column names and fixed layouts of the sensor logs.

A log line holds 20 positional fields: elapsed seconds, five environment
("context") measures and up to 14 channel resistances. The names below are
the ones the landing tables use; resampled tables use the ``*_mean`` names
and upper-case channel ids ``R1``..``R14``.
"""

from __future__ import annotations

import datetime

N_CHANNELS = 14

# Raw context measures in log order: CO (ppm), humidity (%), temperature
# (degrees C), gas flow (ml/min), heater voltage (V).
CONTEXT_RAW = ["co_ppm", "humidity_rh", "temp_c", "flow_ml_min", "heater_v"]

# Bucket means of the context measures, in the same order.
CONTEXT_MEANS = ["co_mean", "rh_mean", "temp_mean", "flow_mean", "heater_v_mean"]

# Raw channel columns of the landing tables and channel ids of the series.
CHANNEL_RAW = [f"r{i}" for i in range(1, N_CHANNELS + 1)]
CHANNELS = [f"R{i}" for i in range(1, N_CHANNELS + 1)]

# The six measures of a long (one row per channel) resampled row.
MEASURES = CONTEXT_MEANS + ["res_mean"]

# Positional fields of a log line.
LINE_FIELDS = ["time_s"] + CONTEXT_RAW + CHANNEL_RAW

# Columns of a typed reading row, as landed.
READING_COLUMNS = ["device_id", "upload_id", "file", "line_no", "ingested_at"] + LINE_FIELDS

# Long resampled series row and its rebased form.
SERIES_KEYS = ["device_id", "sensor_id"]
RESAMPLED_COLUMNS = ["device_id", "sensor_id", "t5"] + MEASURES
REBASED_COLUMNS = RESAMPLED_COLUMNS + ["timestamp_norm"]

# Wide timeline: one row per board and tick.
WIDE_COLUMNS = ["device_id", "timestamp_norm", "t5"] + CONTEXT_MEANS + CHANNELS

# Synthetic clock of rebased series: origin and step.
REBASE_ORIGIN = datetime.datetime(2025, 9, 1, 0, 0, 0)
STEP_SECONDS = 300

# The eleven inputs of the per-series one-step models, in order.
LAGS = (1, 2, 3, 6, 12)
MODEL_FEATURES = CONTEXT_MEANS + ["res_mean"] + [f"res_lag{k}" for k in LAGS]

# Inputs and targets of the multi-output sequence model.
SEQUENCE_INPUTS = CONTEXT_MEANS + CHANNELS
SEQUENCE_TARGETS = [f"next_{c}" for c in CHANNELS]
