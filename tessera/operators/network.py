"""A text classifier with one hidden layer, or none, whose weights are a table, one row per term.

Without a hidden layer it is multinomial logistic regression.  Documents are sparse and a
vocabulary grows with its corpus, so neither the documents nor the terms' weights are ever
made dense or gathered in one place for training.  Documents are
dealt into parts.  Each part trains on its own documents, holding only the weights of the terms
that occur there; then every weight is averaged over the parts that hold it, and the next round
begins from the averages.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package, work_dir

# Documents that one task trains on, and those that it takes for one step.
PART_ROWS = 8_192
BATCH_ROWS = 64
# Passes over its documents that a part makes before the weights are averaged.
PASSES = 5
# Training has converged when the mean loss from averaged weights is below this or falls by a smaller share.
SMALL_LOSS, SMALL_GAIN = 0.02, 0.01
# Length of the first steps, with a hidden layer and without.
RATE, PLAIN_RATE = 0.1, 50.0
OFFSET_SHARE = 0.01

# Weights that belong to no term: the hidden units' offsets (without a hidden layer those of the classes), the mean loss of the
# first pass from averaged weights, and behind a hidden layer from OUTPUT downwards the offset and weights of each class.
HIDDEN_OFFSET, LOSS, OUTPUT = -1, -2, -3
STATE = "part int, term int, weights binary"


def _first_weights(terms: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Small weights that depend on the term and ``seed`` alone, so all parts begin alike."""
    start = np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = terms.astype(np.int64).astype(np.uint64)[:, None] * np.uint64(width) + np.arange(width, dtype=np.uint64) + start
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(40)).astype(np.float32) / np.float32(2 ** 24) - np.float32(0.5)) * np.float32(0.2)


def _hidden(x: np.ndarray, weights: np.ndarray, offset: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x @ weights + offset, -30, 30)))


def _batch(indices: np.ndarray, values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a few documents and the documents as a small dense matrix over just these terms."""
    terms, column = np.unique(indices, return_inverse=True)
    x = np.zeros((rows, len(terms)), np.float32)
    x[row, column] = values
    return terms, x


def _ragged(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list column and where each list begins, with the end behind them."""
    lists = pa.concat_arrays(column.chunks)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _trainer(width: int, classes: int, seed: int, passes: int, rate: float):
    """Trains one part for some passes: its documents and weights in, its new weights out.

    A ``width`` of 0 leaves out the hidden layer: terms have one weight for each class.
    """
    own = np.arange(OUTPUT + 1 - (classes if width else 0), 0)
    size, units = (width + 1, width) if width else (classes, classes)

    def train(docs: pa.Table, state: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc")
        indices, begin = _ragged(docs["indices"])
        values = _ragged(docs["values"])[0].astype(np.float32)
        label = docs["class"].to_numpy().astype(np.int64)
        terms = np.concatenate([own, np.unique(indices)])
        if len(state):
            order = np.argsort(state["term"].to_numpy())
            w = _matrix(state["weights"])[order].copy()
        else:
            w = _first_weights(terms, size, seed) if width else np.zeros((len(terms), size), np.float32)
        where = np.searchsorted(terms, indices)
        out = np.arange(OUTPUT - classes + 1, OUTPUT + 1)[::-1] + len(own)
        offset, loss_row = len(own) + HIDDEN_OFFSET, len(own) + LOSS
        squares = np.full_like(w, 1e-4)

        def step(rows: np.ndarray, gradient: np.ndarray, columns: slice) -> None:
            if not width:  # common terms lead: equal steps for rare ones would learn single documents by heart
                w[rows] -= rate * gradient
                return
            squares[rows, columns] += gradient * gradient
            w[rows, columns] -= rate * gradient / np.sqrt(squares[rows, columns])

        rng = np.random.default_rng(seed)
        loss = 0.0
        for number in range(passes):
            shuffled = rng.permutation(len(label))
            for at in range(0, len(shuffled), BATCH_ROWS):
                chosen = shuffled[at:at + BATCH_ROWS]
                n = len(chosen)
                lengths = begin[chosen + 1] - begin[chosen]
                row = np.repeat(np.arange(n), lengths)
                flat = np.arange(lengths.sum()) + np.repeat(begin[chosen] - np.cumsum(lengths) + lengths, lengths)
                used, x = _batch(where[flat], values[flat], row, n)
                if width:
                    hidden = _hidden(x, w[used, :width], w[offset, :width])
                    raw = hidden @ w[out, :width].T + w[out, width]
                else:
                    raw = x @ w[used] + w[offset]
                p = np.exp(raw - raw.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                if number == 0:
                    loss -= float(np.log(np.maximum(p[np.arange(n), label[chosen]], 1e-12)).sum())
                p[np.arange(n), label[chosen]] -= 1
                p /= n
                back = p
                if width:
                    back = (p @ w[out, :width]) * hidden * (1 - hidden)
                    step(out, np.column_stack([p.T @ hidden, p.sum(axis=0)]), slice(0, size))
                step(used, x.T @ back, slice(0, units))
                # Every document moves the classes' own offsets; at full length these steps would swing to and fro.
                step(np.array([offset]), back.sum(axis=0)[None, :] * (1 if width else OFFSET_SHARE), slice(0, units))
        w[loss_row] = loss / max(1, len(label))
        part = np.full(len(terms), docs["part"][0].as_py(), np.int32)
        return pa.table({"part": part, "term": terms.astype(np.int32), "weights": [r.tobytes() for r in w]})
    return train


def _average(state: pa.Table) -> pa.Table:
    """Gives every part that holds a weight its mean over all of them."""
    state = state.sort_by([("term", "ascending"), ("part", "ascending")])
    terms, begin, held = np.unique(state["term"].to_numpy(), return_index=True, return_counts=True)
    mean = np.add.reduceat(_matrix(state["weights"]), begin, axis=0) / held[:, None].astype(np.float32)
    weights = [r.tobytes() for r in mean]
    return pa.table({"part": state["part"], "term": state["term"],
                     "weights": [weights[i] for i in np.repeat(np.arange(len(terms)), held)]})


class NetworkModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Fitted stage: the class of the strongest output for every row of ``features``."""

    def __init__(self, weights: DataFrame | None = None):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="class_index")
        self.weights = weights
        self._sent = None

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NetworkReader(cls)

    def _send(self):
        """The weights as one matrix of single-precision numbers, sent to the executors once."""
        if self._sent is None:
            rows = self.weights.toArrow()
            terms = rows["term"].to_numpy()
            own = -int(terms.min())
            matrix = np.zeros((own + max(0, int(terms.max()) + 1), len(rows["weights"][0].as_py()) // 4), np.float32)
            for batch in rows.to_batches(max_chunksize=65_536):
                matrix[batch["term"].to_numpy() + own] = _matrix(batch["weights"])
            self._sent = self.weights.sparkSession.sparkContext.broadcast((own, matrix))
        return self._sent

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        sent = self._send()

        @F.arrow_udf("double")
        def strongest(vectors: pa.Array) -> pa.Array:
            own, w = sent.value
            layered = own > -LOSS
            width = w.shape[1] - 1
            out = w[own + OUTPUT::-1] if layered else None
            (indices, begin), (values, _) = (_ragged(pa.chunked_array([column])) for column in vectors.flatten())
            found = [np.empty(0)]
            for at in range(0, len(vectors), BATCH_ROWS):
                bounds = begin[at:at + BATCH_ROWS + 1]
                flat, n = slice(bounds[0], bounds[-1]), len(bounds) - 1
                terms, x = _batch(indices[flat].astype(np.int64), values[flat], np.repeat(np.arange(n), np.diff(bounds)), n)
                if layered:
                    hidden = _hidden(x, w[own + terms, :width], w[own + HIDDEN_OFFSET, :width])
                    raw = hidden @ out[:, :width].T + out[:, width]
                else:
                    raw = x @ w[own + terms] + w[own + HIDDEN_OFFSET]
                found.append(raw.argmax(axis=1))
            return pa.array(np.concatenate(found).astype(float))

        vector = F.unwrap_udt(self.getFeaturesCol())
        return df.withColumn(self.getPredictionCol(), strongest(
            F.struct(vector["indices"].alias("indices"), vector["values"].alias("values"))))


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.weights.write.parquet(os.path.join(path, "weights"))


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        model = super().load(path)
        model.weights = self.sparkSession.read.schema("term int, weights binary").parquet(os.path.join(path, "weights"))
        return model


def fit_network(rows: DataFrame, hidden: int, classes: int, max_iter: int, seed: int = 0) -> tuple[NetworkModel, bool]:
    """A network trained on ``features, class``, and whether it converged within ``max_iter`` passes.

    ``hidden`` is the number of hidden units; 0 gives multinomial logistic regression.
    """
    spark = rows.sparkSession
    ship_package(spark)
    work_dir(spark)
    parts = max(1, -(-rows.count() // PART_ROWS))
    vector = F.unwrap_udt("features")
    docs = rows.select(F.monotonically_increasing_id().alias("doc"), vector["indices"].alias("indices"),
                       vector["values"].alias("values"), "class")
    docs = docs.withColumn("part", F.pmod("doc", F.lit(parts)).cast("int")).persist()
    state, before, done, converged = spark.createDataFrame([], STATE), float("inf"), 0, False
    while done < max_iter and not converged:
        passes = min(PASSES, max_iter - done)
        train = _trainer(hidden, classes, seed + done, passes, (RATE if hidden else PLAIN_RATE) / (1 + done / PASSES) ** 0.5)
        trained = docs.groupBy("part").cogroup(state.groupBy("part")).applyInArrow(train, STATE)
        # A few thousand terms at a time are averaged.
        block = F.when(F.col("term") < 0, F.col("term")).otherwise(F.floor(F.col("term") / 1024))
        new = trained.groupBy(block.alias("block")).applyInArrow(_average, STATE).checkpoint()
        loss = float(np.frombuffer(new.where(F.col("term") == LOSS).select("weights").first()[0], np.float32)[0])
        state, done = new, done + passes
        converged = loss < SMALL_LOSS or 0 <= before - loss < SMALL_GAIN * before
        before = loss
    docs.unpersist()
    weights = state.where(F.col("term") != LOSS).groupBy("term").agg(F.first("weights").alias("weights"))
    return NetworkModel(weights), converged
