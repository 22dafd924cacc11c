"""Forecasting jobs: supervised tables, splits, scalers, linear and forest
backtests, persistence baselines and their metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorspark.functions.columns import seconds_between
from sensorspark.operators import forests, metrics, models, scaling, sequence, supervised, time_blocks
from sensorspark.plans.pipeline import SensorPipeline
from sensorspark.schema import CHANNELS, CONTEXT_MEANS, LAGS, MODEL_FEATURES, REBASE_ORIGIN, SEQUENCE_INPUTS, SEQUENCE_TARGETS, STEP_SECONDS

SERIES = ["device_id", "sensor_id"]
BOARD = ["device_id"]
SUPERVISED_COLUMNS = [
    "device_id", "sensor_id", "timestamp_norm", "t5", *CONTEXT_MEANS, "res_mean",
    *[f"res_lag{k}" for k in LAGS], "y_next", "split",
]
MULTI_OUTPUT_COLUMNS = ["device_id", "timestamp_norm", *SEQUENCE_INPUTS, *SEQUENCE_TARGETS]
METRIC_COLUMNS = ["device_id", "sensor_id", "model", "n_test", "mae", "rmse", "mape", "r2"]


def supervised_frame(p: SensorPipeline, block_rows: int = 50_000) -> DataFrame:
    """The supervised table. Lags, targets and ranks are taken within blocks of
    ``block_rows`` ticks, about half a year, so that no task holds a longer part
    of a series."""
    s = p.rebased_series()
    tick = seconds_between(F.lit(REBASE_ORIGIN).cast("timestamp_ntz"), "timestamp_norm") / STEP_SECONDS
    s = time_blocks.with_margins(s, tick, block_rows, before=max(LAGS), after=1)
    keys = [*SERIES, time_blocks.BLOCK]
    s = supervised.next_step_target(s, keys, "timestamp_norm", "res_mean", "y_next")
    s = supervised.lag_features(s, keys, "timestamp_norm", "res_mean", LAGS)
    s = time_blocks.without_margins(s).dropna(subset=["y_next", *[f"res_lag{k}" for k in LAGS], "res_mean", *CONTEXT_MEANS])
    s = p.ws.materialize("supervised_rows", s.select(*SUPERVISED_COLUMNS[:-1], time_blocks.BLOCK))
    s = supervised.chronological_split(s, SERIES, "timestamp_norm", 0.7, 0.9)
    return p.ws.materialize("supervised_table", s.select(*SUPERVISED_COLUMNS))


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step forecasting table per channel series: next-bucket target, five
    resistance lags, complete rows only and a chronological 70/20/10 split."""
    return supervised_frame(SensorPipeline(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the supervised table per channel series and split."""
    s = supervised_frame(SensorPipeline(spark, data_dir))
    return s.groupBy("device_id", "sensor_id", "split").agg(F.count(F.lit(1)).alias("n_rows"))


def train_zscore_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardisation statistics (mean, sample std) of the eleven model
    inputs per channel series, fitted on train rows only."""
    s = supervised_frame(SensorPipeline(spark, data_dir)).filter(F.col("split") == "train")
    st = scaling.fit_standardizer(s, SERIES, MODEL_FEATURES, ddof=1)
    return st.select(*SERIES, "feature", F.col("_n").alias("n_train"), "mean", "std")


def linear_models(p: SensorPipeline) -> DataFrame:
    """Least-squares model per series with >= 12 train rows; written as the
    model table. A series of that length always has test rows as well."""
    train = supervised_frame(p).filter(F.col("split") == "train")
    fitted = models.fit_linear(train, SERIES, MODEL_FEATURES, "y_next")
    return p.ws.materialize("linear_models", fitted.filter(F.col("n_train") >= 12))


def linear_scored(p: SensorPipeline) -> DataFrame:
    test = supervised_frame(p).filter(F.col("split") == "test")
    # One model per channel series: boards x 14 rows at most.
    pred = models.predict_linear(test, F.broadcast(linear_models(p)), SERIES, MODEL_FEATURES)
    return pred.select(*SERIES, "timestamp_norm", F.col("y_next").alias("y"), "yhat")


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row of every modelled series with its linear prediction."""
    return linear_scored(SensorPipeline(spark, data_dir))


def linear_metrics(p: SensorPipeline) -> DataFrame:
    m = metrics.regression_metrics(linear_scored(p), SERIES)
    return m.withColumn("model", F.lit("lr")).select(*METRIC_COLUMNS)


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel series: least squares on train rows, scored on test rows."""
    return linear_metrics(SensorPipeline(spark, data_dir))


def forecast_next_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each modelled series' coming bucket from its latest one, for
    operators who watch the boards live. NULL when an input of the latest bucket
    is missing; no older bucket stands in."""
    p = SensorPipeline(spark, data_dir)
    s = supervised.lag_features(p.rebased_series(), SERIES, "timestamp_norm", "res_mean", LAGS)
    following = F.lead("timestamp_norm", 1).over(Window.partitionBy(*SERIES).orderBy("timestamp_norm"))
    latest = s.withColumn("_next", following).filter(F.col("_next").isNull())
    pred = models.predict_linear(latest, F.broadcast(linear_models(p)), SERIES, MODEL_FEATURES)
    return pred.select(
        *SERIES,
        F.col("t5").alias("last_t5"),
        F.timestamp_add("MINUTE", F.lit(5), F.col("timestamp_norm")).alias("forecast_for"),
        F.col("res_mean").alias("res_last"),
        "yhat",
    )


def persistence_frame(p: SensorPipeline) -> DataFrame:
    test = supervised_frame(p).filter(F.col("split") == "test")
    return test.select(*SERIES, "timestamp_norm", F.col("y_next").alias("y"), F.col("res_mean").alias("yhat"))


def persistence_scores(p: SensorPipeline) -> DataFrame:
    m = metrics.regression_metrics(persistence_frame(p), SERIES)
    return m.withColumn("model", F.lit("persistence")).select(*METRIC_COLUMNS)


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive forecast 'next bucket equals this bucket' scored on each
    series' test rows: the baseline of the backtest."""
    return persistence_scores(SensorPipeline(spark, data_dir))


def metrics_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and persistence metrics side by side per channel series."""
    p = SensorPipeline(spark, data_dir)
    both = linear_metrics(p).unionByName(persistence_scores(p))
    return metrics.metrics_by_series(both, SERIES, ["lr", "persistence"])


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, mean and sample standard deviation of each metric."""
    p = SensorPipeline(spark, data_dir)
    return metrics.metrics_summary(linear_metrics(p).unionByName(persistence_scores(p)))


def forest_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per algorithm (least squares, random forest), mean and sample standard
    deviation of each metric over the channel series, with the total seconds
    spent on fitting and on scoring."""
    runs = backtest(spark, data_dir)
    # The linear run is timed as a whole, the forests one by one.
    total = lambda c: F.when(F.col("model") == "lr", F.max(c)).otherwise(F.sum(c)).alias(f"{c}_total")
    times = runs.groupBy("model").agg(total("train_s"), total("infer_s"))
    return metrics.metrics_summary(runs).join(times, "model")


def forecast_trace_r10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel R10's test rows per board in time order: actual next-bucket
    resistance with the linear and persistence predictions."""
    p = SensorPipeline(spark, data_dir)
    test = supervised_frame(p).filter((F.col("sensor_id") == "R10") & (F.col("split") == "test"))
    lr = linear_scored(p).filter(F.col("sensor_id") == "R10").select("device_id", "timestamp_norm", F.col("yhat").alias("yhat_lr"))
    j = test.join(lr, ["device_id", "timestamp_norm"], "left")
    pos = F.row_number().over(Window.partitionBy("device_id").orderBy("timestamp_norm")) - 1
    return j.select(
        "device_id",
        pos.cast("long").alias("pos"),
        "timestamp_norm",
        F.col("y_next").alias("y"),
        "yhat_lr",
        F.col("res_mean").alias("yhat_persistence"),
    )


# forests ---------------------------------------------------------------------

def forest_run(p: SensorPipeline, trees: int = 120, depth: int = 12, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """A forest for every series that has a linear model (>= 12 train rows and
    a test row), and the predictions of its test rows. Returns the seconds per
    series and the predictions; the forests stay as the table ``forests``."""
    # One row per channel series: boards x 14 at most.
    s = supervised_frame(p).join(F.broadcast(linear_models(p).select(*SERIES)), SERIES, "left_semi")
    fitted = forests.fit_forests(s.filter(F.col("split") == "train"), SERIES, "timestamp_norm", MODEL_FEATURES, "y_next", trees, depth, seed)
    fitted = p.ws.materialize("forests", fitted)
    test = s.filter(F.col("split") == "test").select(*SERIES, "timestamp_norm", *MODEL_FEATURES, F.col("y_next").alias("y"))
    pred = p.ws.materialize("forest_predictions", forests.predict_forests(test, fitted, SERIES, MODEL_FEATURES))
    times = fitted.groupBy(*SERIES).agg(F.sum("seconds").alias("train_s"))
    times = times.join(pred.groupBy(*SERIES).agg(F.max("seconds").alias("infer_s")), SERIES, "left")
    return times, pred.select(*SERIES, "timestamp_norm", "y", "yhat")


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel series: a random forest (120 trees, depth 12, seed 42) on
    train rows, scored on test rows."""
    p = SensorPipeline(spark, data_dir)
    _, pred = forest_run(p)
    m = metrics.regression_metrics(pred, SERIES)
    return m.withColumn("model", F.lit("rf")).select(*METRIC_COLUMNS)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row of every series with a forest, in time order: the actual
    next-bucket resistance beside the forest's prediction."""
    _, pred = forest_run(SensorPipeline(spark, data_dir))
    pos = F.row_number().over(Window.partitionBy(*SERIES).orderBy("timestamp_norm")) - 1
    return pred.select(*SERIES, pos.cast("long").alias("pos"), "timestamp_norm", "y", "yhat")


def backtest(spark: SparkSession, data_dir: str, algos: tuple[str, ...] = ("lr", "rf")) -> DataFrame:
    """Backtests each named algorithm on every channel series; reports metrics
    with fit and inference seconds. Unknown algorithms are rejected."""
    unknown = [a for a in algos if a not in models.ALGORITHMS]
    if unknown:
        raise ValueError(f"unknown algorithm(s): {unknown}; known: {models.ALGORITHMS}")
    import time

    p = SensorPipeline(spark, data_dir)
    parts = []
    for a in algos:
        t0 = time.perf_counter()
        if a == "lr":
            linear_models(p)
            fit_s = time.perf_counter() - t0
            pred = linear_scored(p)
            t1 = time.perf_counter()
            pred = p.ws.materialize("lr_predictions", pred.withColumn("model", F.lit(a)))
            infer_s = time.perf_counter() - t1
            m = metrics.regression_metrics(pred, SERIES).withColumn("model", F.lit(a))
            m = m.select(*METRIC_COLUMNS).withColumns({"train_s": F.lit(fit_s), "infer_s": F.lit(infer_s)})
        else:
            timings, pred = forest_run(p)
            m = metrics.regression_metrics(pred, SERIES).withColumn("model", F.lit(a))
            m = m.select(*METRIC_COLUMNS).join(timings, SERIES, "left")
        parts.append(m)
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def backtest_lr_rf_with_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and forest backtests of every channel series with fit and
    inference seconds; predictions are written beside the metrics."""
    return backtest(spark, data_dir, ("lr", "rf"))


# multi-output timeline ------------------------------------------------------------

def multi_output_frame(p: SensorPipeline) -> DataFrame:
    w = p.wide_timeline()
    win = Window.partitionBy(*BOARD).orderBy("timestamp_norm")
    w = w.withColumns({f"next_{c}": F.lead(c, 1).over(win) for c in CHANNELS})
    w = w.dropna(subset=[*SEQUENCE_INPUTS, *SEQUENCE_TARGETS])
    return p.ws.materialize("multi_output_rows", w.select(*MULTI_OUTPUT_COLUMNS))


def multi_output_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, each tick's 19 inputs with the next tick's 14 channel values,
    complete rows only."""
    return multi_output_frame(SensorPipeline(spark, data_dir))


def split_frame(p: SensorPipeline) -> DataFrame:
    m = multi_output_frame(p)
    return supervised.chronological_split(m, BOARD, "timestamp_norm", 0.7, 0.9, pos_col="pos")


def timeline_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 70/20/10 split of each board's complete multi-output rows,
    with the 0-based position inside the split."""
    return split_frame(SensorPipeline(spark, data_dir)).select("device_id", "timestamp_norm", "split", "pos")


def scaler_stats(p: SensorPipeline) -> DataFrame:
    train = split_frame(p).filter(F.col("split") == "train")
    inp = scaling.fit_standardizer(train, BOARD, SEQUENCE_INPUTS, ddof=0, zero_scale_to_one=True, name_col="column")
    tgt = scaling.fit_standardizer(train, BOARD, SEQUENCE_TARGETS, ddof=0, zero_scale_to_one=True, name_col="column")
    out = inp.withColumn("role", F.lit("input")).unionByName(tgt.withColumn("role", F.lit("target")))
    return out.select("device_id", "role", "column", "mean", F.col("std").alias("scale"))


def scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, input and target standardisation (mean, population std,
    0 replaced by 1) fitted on train rows."""
    return scaler_stats(SensorPipeline(spark, data_dir))


def scaled_rows(p: SensorPipeline) -> DataFrame:
    """Split rows standardised with their board's train statistics, written
    once: the per-split windows that follow then start from a plain scan
    rather than from the split's own window plan."""
    rows = split_frame(p)
    st = scaler_stats(p).withColumnRenamed("scale", "std")
    cols = [*SEQUENCE_INPUTS, *SEQUENCE_TARGETS]
    return p.ws.materialize("scaled_rows", scaling.apply_standardizer(rows, st.withColumnRenamed("column", "feature"), BOARD, cols))


def sequence_frame(p: SensorPipeline, length: int = 144) -> DataFrame:
    rows = scaled_rows(p)
    seq = supervised.sliding_sequences(rows, ["device_id", "split"], "timestamp_norm", SEQUENCE_INPUTS, SEQUENCE_TARGETS, length)
    return seq.select("device_id", "split", "end_ts", "x", "y")


def gru_sequence_dataset(spark: SparkSession, data_dir: str, length: int = 144) -> DataFrame:
    """Scaled ``length``-step input windows with the next step's 14 scaled
    channel targets per board and split; windows never cross splits."""
    return sequences_table(SensorPipeline(spark, data_dir), length)


def persistence_rows(p: SensorPipeline, length: int = 144) -> DataFrame:
    """Test rows that end a sequence window (positions length-1 .. m-2)."""
    s = p.ws.materialize("timeline_split_rows", split_frame(p)).filter(F.col("split") == "test")
    m = F.count(F.lit(1)).over(Window.partitionBy(*BOARD))
    s = s.withColumn("_m", m).filter((F.col("pos") >= length - 1) & (F.col("pos") <= F.col("_m") - 2))
    return metrics.channel_errors(s, BOARD, "timestamp_norm", SEQUENCE_TARGETS, CHANNELS, CHANNELS)


def persistence_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and channel, the 'next tick equals this tick' forecast scored
    on the test rows that end a sequence window."""
    e = persistence_rows(SensorPipeline(spark, data_dir))
    return metrics.regression_metrics(e, SERIES, count_name="n_rows").select(
        *SERIES, "n_rows", "mae", "rmse", "mape", "r2"
    )


def persistence_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, the mean over its channels of the persistence RMSE."""
    m = persistence_channel_metrics(spark, data_dir)
    return m.groupBy("device_id").agg(F.max("n_rows").alias("n_rows"), F.avg("rmse").alias("rmse_mean"))


# recurrent forecaster ------------------------------------------------------------------

GRU_LENGTH = 144


def sequences_table(p: SensorPipeline, length: int = GRU_LENGTH) -> DataFrame:
    return p.ws.materialize(f"gru_sequences_{length}", sequence_frame(p, length))


def target_scales(p: SensorPipeline) -> DataFrame:
    """Per board, arrays of the 14 target means and scales in channel order."""
    st = scaler_stats(p).filter(F.col("role") == "target")
    order = {c: i for i, c in enumerate(SEQUENCE_TARGETS)}
    idx = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    st = st.withColumn("_i", idx[F.col("column")])
    agg = st.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("_i", "mean", "scale"))).alias("_s"))
    return agg.select("device_id", F.col("_s.mean").alias("t_mean"), F.col("_s.scale").alias("t_scale"))


def gru_fit(p: SensorPipeline, length: int = GRU_LENGTH, **fit_args) -> tuple[sequence.GruModel, DataFrame]:
    """Trains the recurrent forecaster on the train sequences; validation
    sequences drive early stopping. Returns the model and the test blocks."""
    keys = ["device_id", "split"]
    blocks = sequence.sequence_blocks(scaled_rows(p), keys, "timestamp_norm", SEQUENCE_INPUTS, SEQUENCE_TARGETS, length)
    blocks = p.ws.materialize(f"gru_blocks_{length}", blocks)
    train, val, test = (blocks.filter(F.col("split") == s) for s in ("train", "val", "test"))
    return sequence.fit_gru(train, val, keys, len(SEQUENCE_INPUTS), len(SEQUENCE_TARGETS), length, **fit_args), test


def gru_predict(p: SensorPipeline, model: sequence.GruModel, test: DataFrame) -> DataFrame:
    """The model's predictions of the test blocks in original units."""
    # One row of 14 means and scales per board.
    pred = sequence.predict_gru(test, ["device_id", "split"], model).join(F.broadcast(target_scales(p)), "device_id")

    def unscale(c: str):
        return F.transform(c, lambda v, i: v * F.col("t_scale")[i] + F.col("t_mean")[i])

    out = pred.select("device_id", "end_ts", unscale("y").alias("y"), unscale("yhat").alias("yhat"))
    return p.ws.materialize(f"gru_predictions_{model.length}", out)


def gru_run(p: SensorPipeline, length: int = GRU_LENGTH, **fit_args) -> tuple[sequence.GruModel, DataFrame]:
    """Trains the recurrent forecaster and scores the test sequences. Returns
    (model, predictions)."""
    model, test = gru_fit(p, length, **fit_args)
    return model, gru_predict(p, model, test)


def gru_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recurrent forecaster (GRU 64, Dense 64 ReLU, Dense 14; Adam, MSE,
    up to 20 epochs, batch 64, patience 3) trained on the train sequences
    and its 14-channel predictions of the test sequences, in original units.
    The loss history is written beside them."""
    p = SensorPipeline(spark, data_dir)
    model, pred = gru_run(p)
    write_gru_history(p, model)
    return pred


def write_gru_history(p: SensorPipeline, model: sequence.GruModel) -> DataFrame:
    """One row per epoch with the training and validation loss."""
    return p.ws.materialize("gru_history", p.spark.createDataFrame(model.history, "epoch int, loss double, val_loss double"))


def gru_errors(pred: DataFrame) -> DataFrame:
    z = pred.select("device_id", "end_ts", F.posexplode(F.arrays_zip("y", "yhat")).alias("i", "e"))
    return z.select(
        "device_id", "end_ts", F.concat(F.lit("R"), (F.col("i") + 1).cast("string")).alias("sensor_id"),
        F.col("e.y").alias("y"), F.col("e.yhat").alias("yhat"),
    )


def gru_metrics(p: SensorPipeline) -> DataFrame:
    _, pred = gru_run(p)
    m = metrics.regression_metrics(gru_errors(pred), SERIES, count_name="n_rows")
    return m.select(*SERIES, "n_rows", "mae", "rmse", "mape", "r2")


def gru_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and channel: MAE, RMSE, MAPE and floored R^2 of the recurrent
    forecaster on the test sequences, in original units."""
    return gru_metrics(SensorPipeline(spark, data_dir))


def gru_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, mean and sample standard deviation over its channels of each
    metric of the recurrent forecaster."""
    return metrics.metrics_summary(gru_metrics(SensorPipeline(spark, data_dir)), "device_id")


def gru_trace_r10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel R10's test sequences per board in time order: the actual next
    resistance beside the recurrent forecast, to draw both."""
    _, pred = gru_run(SensorPipeline(spark, data_dir))
    r10 = gru_errors(pred).filter(F.col("sensor_id") == "R10")
    pos = F.row_number().over(Window.partitionBy("device_id").orderBy("end_ts")) - 1
    return r10.select("device_id", pos.cast("long").alias("pos"), "end_ts", "y", "yhat")


def gru_vs_persistence_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, mean channel RMSE of the recurrent forecaster and of
    persistence on the same timestamps, and whether the model wins."""
    p = SensorPipeline(spark, data_dir)
    _, pred = gru_run(p)
    g = gru_errors(pred).withColumnRenamed("end_ts", "timestamp_norm")
    base = persistence_rows(p).withColumnRenamed("yhat", "yhat_p")
    j = g.join(base.select("device_id", "timestamp_norm", "sensor_id", "yhat_p"), ["device_id", "timestamp_norm", "sensor_id"])
    per = j.groupBy(*SERIES).agg(
        F.sqrt(F.avg((F.col("yhat") - F.col("y")) ** 2)).alias("rmse_gru"),
        F.sqrt(F.avg((F.col("yhat_p") - F.col("y")) ** 2)).alias("rmse_persistence"),
        F.count(F.lit(1)).alias("n"),
    )
    out = per.groupBy("device_id").agg(
        F.max("n").alias("n_rows"), F.avg("rmse_gru").alias("rmse_gru"), F.avg("rmse_persistence").alias("rmse_persistence")
    )
    return out.withColumn("gru_beats_persistence", F.col("rmse_gru") < F.col("rmse_persistence"))
