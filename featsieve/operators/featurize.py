"""Batch inference of a caller-supplied network over labelled pictures.

A :class:`Network` names a model and how to load it.  ``featurize`` resizes every decoded
picture to the network's input size in Arrow batches, then runs the network with
``predict_batch_udf``, which loads the model once per Python worker and feeds it fixed-size
batches.  Nothing is collected; the output is ``(…, features array<double>)`` rows.

No pretrained weights ship with the library: callers register their own network (for
example an exported ONNX file through :func:`onnx_network`).  An unknown network name is
refused before any Spark job runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# colour values of resized pictures that leave a Python worker together; each takes tens of bytes on its way to Arrow
VALUES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Network:
    """A feature extractor: ``make_predict_fn()`` returns ``f(batch (N, H, W, 3) float32) -> (N, D)``.

    A network without ``height`` and ``width`` takes pictures of any size, one at a time.
    """

    name: str
    height: int | None
    width: int | None
    output_dim: int
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]]


def onnx_network(name: str, model_path: str, height: int | None = None, width: int | None = None,
                 output_dim: int = 0, scale: float = 1.0) -> Network:
    """A network exported to ONNX, run with onnxruntime on the executors (one session per worker).

    The file is read here and its content shipped, so only the calling machine needs it. Colour
    values (0 to 255) are multiplied by ``scale`` first.
    """
    with open(model_path, "rb") as f:
        content = f.read()

    def make():
        import onnxruntime as ort
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1  # Spark runs a task on every core
        session = ort.InferenceSession(content, options, providers=["CPUExecutionProvider"])
        taken = session.get_inputs()[0]
        kind = np.float64 if taken.type == "tensor(double)" else np.float32

        def predict(batch: np.ndarray) -> np.ndarray:
            return session.run(None, {taken.name: (batch.astype(kind) * scale).astype(kind)})[0].reshape(len(batch), -1)
        return predict
    return Network(name, height, width, output_dim, make)


def resize_nearest(pixels: np.ndarray, h: int, w: int, c: int, out_h: int, out_w: int) -> np.ndarray:
    """BGR(A) or grey pixels to an ``(out_h, out_w, 3)`` RGB float array by nearest neighbour."""
    img = np.asarray(pixels, dtype=np.float32).reshape(h, w, c)
    if c == 1:
        img = np.repeat(img, 3, axis=2)
    else:
        img = img[:, :, [2, 1, 0]]
    rows = (np.arange(out_h) * h // out_h).clip(0, h - 1)
    cols = (np.arange(out_w) * w // out_w).clip(0, w - 1)
    return img[rows][:, cols]


def _resize_udf(out_h: int, out_w: int):
    """Resized pictures, passed on in parts of bounded size however many a batch has."""
    at_once = max(1, VALUES_AT_ONCE // (out_h * out_w * 3))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def resize(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in parts:
            for start in range(0, len(batch[0]), at_once):
                rows = zip(*(column.iloc[start:start + at_once] for column in batch))
                yield pd.Series([resize_nearest(p, h, w, c, out_h, out_w).reshape(-1) for p, h, w, c in rows], dtype=object)
    return resize


def _any_size_udf(network: Network):
    """Network output of pictures in their own size, each run alone."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        predict = network.make_predict_fn()
        for batch in parts:
            yield pd.Series([predict(resize_nearest(p, h, w, c, h, w)[None])[0].astype(np.float64) for p, h, w, c in zip(*batch)], dtype=object)
    return run


def featurize(pictures: DataFrame, network: Network, batch_size: int = 64) -> DataFrame:
    """Add ``features`` (network output) to rows with ``pixels, height, width, n_channels``."""
    if network.height is None or network.width is None:
        return pictures.withColumn("features", _any_size_udf(network)("pixels", "height", "width", "n_channels")).drop("pixels")
    resized = pictures.withColumn(
        "__input", _resize_udf(network.height, network.width)(F.col("pixels"), F.col("height"),
                                                              F.col("width"), F.col("n_channels")))
    predict = predict_batch_udf(network.make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                                batch_size=batch_size,
                                input_tensor_shapes=[[network.height, network.width, 3]])
    return resized.withColumn("features", predict(F.col("__input"))).drop("__input", "pixels")


def resolve(name: str, networks: dict[str, Network]) -> Network:
    if name not in networks:
        raise ValueError(f"unknown network {name!r}; registered: {sorted(networks)}")
    return networks[name]
