"""Distributed epoch training, validation and inference for the classifiers.

Each epoch is one Spark job: the current state (weights and optimizer moments)
is broadcast, every partition of the training table runs mini-batches over its
rows, and the partition states are averaged by a ``groupBy(chunk)`` over
fixed-size state chunks (so no single task or the driver ever sums whole
per-partition models). The averaged state is written to the run folder, which
doubles as the checkpoint store: the best epoch is kept and a restarted run
resumes from it. Validation is a job of its own over any number of rows, batch
by batch; it runs beside the next epoch, which starts from the same state. Partitions are fixed by a hash of the row key and sorted, and random
draws are seeded by (seed, epoch, partition), so a run is repeatable.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.functions import network as nn
from vitrine.operators.sampling import hashed_sample
from vitrine.session import cut_lineage, ship_package, written

log = logging.getLogger(__name__)

CHUNK_FLOATS = 1 << 20
#: Tasks that train side by side, at any size of the data; their states are averaged after every epoch.
PARTITIONS = 4
STATE_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType()), T.StructField("n", T.DoubleType()),
    T.StructField("loss", T.DoubleType()), T.StructField("correct", T.DoubleType()),
    T.StructField("data", T.BinaryType()),
])
METRIC_SCHEMA = T.StructType([
    T.StructField("n", T.DoubleType()), T.StructField("loss", T.DoubleType()), T.StructField("correct", T.DoubleType()),
])
HISTORY_SCHEMA = "model string, epoch int, accuracy double, loss double, val_accuracy double, val_loss double"


def _elements(lists: pa.Array, dtype: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)


def to_batch(rows: pa.RecordBatch, spec: nn.NetSpec) -> nn.Batch:
    """Rows of features as a network batch, without a Python object per row.

    Sparse features beyond the network's inputs share these.
    """
    n = rows.num_rows
    if spec.sparse_input:
        indptr = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(pc.list_value_length(rows["indices"]).to_numpy(zero_copy_only=False), out=indptr[1:])
        return nn.Batch(n, indptr=indptr, indices=_elements(rows["indices"], np.int64) % spec.input_size,
                        values=_elements(rows["values"], np.float32))
    return nn.Batch(n, x=_elements(rows["features"], np.float32).reshape(n, spec.input_size))


def _labels(rows: pa.RecordBatch) -> np.ndarray:
    return rows["label"].to_numpy(zero_copy_only=False).astype(np.int64)


def _feature_columns(spec: nn.NetSpec) -> list[str]:
    return ["indices", "values"] if spec.sparse_input else ["features"]


@dataclass(frozen=True)
class TrainingTable:
    """Rows to train on, in a fixed partitioning, and rows to validate on, in any."""

    train: DataFrame
    validation: DataFrame

    def unpersist(self) -> None:
        self.train.unpersist()
        self.validation.unpersist()


def training_table(train: DataFrame, validation: DataFrame, key: str, spec: nn.NetSpec) -> TrainingTable:
    """Train rows with a fixed partitioning (hashed by key, sorted, checkpointed) and validation rows, both cached.

    A task holds its share of the train rows in memory. The number of
    partitions belongs to the method, as their states are averaged, and is the
    same for any number of rows; bound the rows with
    :func:`bounded_training_rows`. Validation rows need no bound: they stay in
    the partitions they come in.
    """
    features = _feature_columns(spec)
    fixed = train.select(key, "label", *features).repartition(PARTITIONS, key).sortWithinPartitions(key)
    return TrainingTable(
        cut_lineage(fixed).persist(StorageLevel.MEMORY_AND_DISK),
        validation.select("label", *features).persist(StorageLevel.MEMORY_AND_DISK))


def bounded_training_rows(rows: DataFrame, key: str, most_rows: int) -> DataFrame:
    """At most ``most_rows`` rows to fit a model on, the first in the order of a hash of their key."""
    return rows.join(hashed_sample(rows.select(key), key, most_rows), key, "left_semi")


def _chunks(state: np.ndarray) -> list[tuple[int, bytes]]:
    return [(i, state[s:s + CHUNK_FLOATS].tobytes()) for i, s in enumerate(range(0, state.size, CHUNK_FLOATS))]


def _from_chunks(rows, size: int) -> np.ndarray:
    state = np.zeros(size, dtype=np.float32)
    for r in rows:
        start = r["chunk"] * CHUNK_FLOATS
        piece = np.frombuffer(r["data"], dtype=np.float32)
        state[start:start + piece.size] = piece
    return state


def run_epoch(table: DataFrame, spec: nn.NetSpec, state: np.ndarray, epoch: int) -> list[Row]:
    """One job: a training pass from ``state`` over the train rows.

    Returns chunk rows of the new state (averaged over partitions, weighted by
    their row counts) with the metrics of this pass on chunk 0; none if there are no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(state)
    arrow_schema = pa.schema([(f.name, pa.int32() if f.name == "chunk" else
                               (pa.binary() if f.name == "data" else pa.float64())) for f in STATE_SCHEMA.fields])
    seed = spec.seed
    # Each task takes a share of an epoch's steps. Plain gradient steps are lengthened to match; Adam's adapt.
    local_spec = replace(spec, learning_rate=spec.learning_rate * PARTITIONS) if spec.optimizer == "sgd" else spec

    def epoch_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        trn = pa.concat_batches(parts)
        local = np.array(bc.value, copy=True)
        rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        loss, correct = nn.train_epoch(local_spec, local, to_batch(trn, spec), _labels(trn), rng)
        rows = _chunks(local)
        first = [c == 0 for c, _ in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in rows], pa.int32()),
             pa.array([float(trn.num_rows)] * len(rows), pa.float64()),
             pa.array([loss if f else 0.0 for f in first], pa.float64()),
             pa.array([correct if f else 0.0 for f in first], pa.float64()),
             pa.array([d for _, d in rows], pa.binary())],
            schema=arrow_schema,
        )

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        weights = pdf["n"].to_numpy()
        if len(pdf) == 1 or weights.sum() == 0:
            mean = np.frombuffer(pdf["data"].iloc[0], dtype=np.float32)
        else:
            stacked = np.stack([np.frombuffer(d, dtype=np.float32) for d in pdf["data"]])
            mean = (stacked * (weights / weights.sum())[:, None]).sum(axis=0).astype(np.float32)
        out = {"chunk": [int(pdf["chunk"].iloc[0])], "n": [weights.sum()]}
        for c in ("loss", "correct"):
            out[c] = [pdf[c].sum()]
        out["data"] = [mean.tobytes()]
        return pd.DataFrame(out)

    rows = table.mapInArrow(epoch_fn, STATE_SCHEMA).groupBy("chunk").applyInPandas(average, STATE_SCHEMA).collect()
    bc.destroy()
    return rows


def evaluate(df: DataFrame, spec: nn.NetSpec, state: np.ndarray) -> tuple[float, float, float]:
    """``(rows, mean smoothed cross-entropy, accuracy)`` of ``state`` on ``df``."""
    spark = df.sparkSession
    ship_package(spark)
    params = state[: spec.n_params()].copy()
    bc = spark.sparkContext.broadcast(params)
    arrow_schema = pa.schema([("n", pa.float64()), ("loss", pa.float64()), ("correct", pa.float64())])

    def eval_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = nn.split_params(spec, bc.value)
        n = loss = correct = 0.0
        for b in batches:
            if b.num_rows == 0:
                continue
            l_, c_ = nn.evaluate(spec, p, to_batch(b, spec), _labels(b))
            n, loss, correct = n + b.num_rows, loss + l_, correct + c_
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([loss]), pa.array([correct])], schema=arrow_schema)

    row = df.select("label", *_feature_columns(spec)).mapInArrow(eval_fn, METRIC_SCHEMA).agg(
        F.sum("n").alias("n"), F.sum("loss").alias("loss"), F.sum("correct").alias("correct")
    ).first()
    bc.unpersist()
    n = row["n"] or 0.0
    return n, (row["loss"] / n if n else float("nan")), (row["correct"] / n if n else 0.0)


@dataclass
class FitResult:
    state: np.ndarray
    best_epoch: int | None
    best_val_accuracy: float
    stopped_epoch: int
    run_dir: str


def _write_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str, path: str, mode: str = "overwrite") -> None:
    """Write a few rows of the driver, as an Arrow table so that no Python worker has to start for them."""
    arrow_schema = to_arrow_schema(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    table = pa.Table.from_pylist([dict(zip(arrow_schema.names, row)) for row in rows], schema=arrow_schema)
    spark.createDataFrame(table).write.mode(mode).parquet(path)


def _write_state(spark: SparkSession, state: np.ndarray, path: str) -> None:
    _write_rows(spark, [(c, 0.0, 0.0, 0.0, d) for c, d in _chunks(state)], STATE_SCHEMA, path)


def _read_state(spark: SparkSession, path: str, size: int) -> np.ndarray:
    return _from_chunks(spark.read.schema(STATE_SCHEMA).parquet(path).collect(), size)


def fit(
    table: TrainingTable,
    spec: nn.NetSpec,
    run_dir: str,
    model_name: str,
    epochs: int = 100,
    patience: int = 10,
    max_epochs_this_call: int | None = None,
) -> FitResult:
    """Train with early stopping on validation accuracy, checkpointing every epoch.

    ``table`` comes from :func:`training_table`. ``run_dir`` holds
    ``state/epoch=N`` (the state of each epoch that improved), ``history``
    (one row per epoch) and ``best`` (the best epoch so far). A run whose ``run_dir`` has a
    best epoch resumes from that epoch's state. A state is kept as best only
    when it beats every earlier one, starting with the untrained state.
    ``max_epochs_this_call`` interrupts on purpose (to test resuming).
    """
    spark = table.train.sparkSession
    size = spec.state_size()
    history_path, best_path = f"{run_dir}/history", f"{run_dir}/best"
    if written(spark, best_path):
        marker = spark.read.parquet(best_path).first()
        best_epoch, best_acc = marker["epoch"], marker["val_accuracy"]
        state = _read_state(spark, f"{run_dir}/state/epoch={best_epoch}", size)
        start = best_epoch + 1
        log.info("%s: resuming after epoch %d (val_accuracy %.4f)", model_name, best_epoch, best_acc)
    else:
        state = nn.init_state(spec)
        best_epoch, best_acc, start = None, None, 0
    best_state = state.copy()
    waited, trained, pending = 0, 0, None  # pending: (epoch, accuracy, loss) awaiting validation
    epoch = start
    ship_package(spark)
    train = inheritable_thread_target(spark)(run_epoch)
    with ThreadPoolExecutor(1) as pool:
        while True:
            train_now = epoch < start + epochs and not (max_epochs_this_call is not None and trained >= max_epochs_this_call)
            # The next epoch is trained while this one is validated, unless the validation may end the run.
            ahead = pool.submit(train, table.train, spec, state, epoch) if train_now and waited + 1 < patience else None
            _, val_loss, val_acc = evaluate(table.validation, spec, state)
            stop = False
            if pending is None:
                if best_acc is None:
                    best_acc = val_acc
            else:
                p_epoch, p_acc, p_loss = pending
                _write_rows(spark, [(model_name, p_epoch, p_acc, p_loss, val_acc, val_loss)], HISTORY_SCHEMA, history_path, "append")
                if val_acc > best_acc:
                    best_acc, best_epoch, best_state, waited = val_acc, p_epoch, state.copy(), 0
                    # only improving states are kept: they are what a restart resumes from
                    _write_state(spark, state, f"{run_dir}/state/epoch={p_epoch}")
                    _write_rows(spark, [(p_epoch, val_acc)], "epoch int, val_accuracy double", best_path)
                else:
                    waited += 1
                stop = waited >= patience
            if not train_now or stop or not (rows := ahead.result() if ahead else run_epoch(table.train, spec, state, epoch)):
                break
            head = next(r for r in rows if r["chunk"] == 0)
            pending = (epoch, head["correct"] / head["n"] if head["n"] else 0.0, head["loss"] / head["n"] if head["n"] else 0.0)
            state = _from_chunks(rows, size)
            trained += 1
            epoch += 1
    table.unpersist()
    return FitResult(best_state, best_epoch, best_acc, epoch - 1, run_dir)


def predict(
    df: DataFrame, spec: nn.NetSpec, state: np.ndarray, key: str, hidden_layer: int | None = None
) -> DataFrame:
    """``key, category_index, probability`` (and ``hidden`` when a layer is asked for).

    Inference is in float64 and rounded to 12 decimals, so a row's scores do not
    depend on the other rows it is batched with.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(state[: spec.n_params()].copy())
    key_type = df.schema[key].dataType
    fields = [T.StructField(key, key_type), T.StructField("category_index", T.IntegerType()),
              T.StructField("probability", T.ArrayType(T.DoubleType()))]
    if hidden_layer is not None:
        fields.append(T.StructField("hidden", T.ArrayType(T.FloatType())))
    schema = T.StructType(fields)
    arrow_schema = to_arrow_schema(schema)

    def pred_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from vitrine.operators.images import arrow_column

        p = nn.split_params(spec, bc.value)
        for b in batches:
            if b.num_rows == 0:
                continue
            probs, hidden = nn.forward(spec, p, to_batch(b, spec))
            probs = probs.round(12)  # the last digits depend on which rows are multiplied together
            cols = [b[key].cast(arrow_schema.field(0).type),
                    pa.array(probs.argmax(axis=1).astype(np.int32)),
                    arrow_column(list(probs), pa.list_(pa.float64()))]
            if hidden_layer is not None:
                cols.append(arrow_column(list(hidden[hidden_layer].astype(np.float32)), pa.list_(pa.float32())))
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return df.select(key, *_feature_columns(spec)).mapInArrow(pred_fn, schema)


def spec_to_row(spec: nn.NetSpec) -> dict:
    d = asdict(spec)
    d.pop("sizes", None)
    d["hidden"] = list(d["hidden"])
    return d


def spec_from_row(d: dict) -> nn.NetSpec:
    d = dict(d)
    d["hidden"] = tuple(d["hidden"])
    return nn.NetSpec(**d)


def save_params(spark: SparkSession, state: np.ndarray, spec: nn.NetSpec, path: str) -> None:
    """Write a model's parameters (no optimizer state) as chunk rows.

    The rows are built on the driver from the model itself, whose size is set
    by the network, not by the data.
    """
    _write_state(spark, state[: spec.n_params()], path)


def load_params(spark: SparkSession, path: str, spec: nn.NetSpec) -> np.ndarray:
    """A full state holding the saved parameters (optimizer state zeroed)."""
    state = np.zeros(spec.state_size(), dtype=np.float32)
    state[: spec.n_params()] = _read_state(spark, path, spec.n_params())
    return state
