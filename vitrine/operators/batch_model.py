"""Applying a caller-supplied batch model to a table.

``predict_batch_udf`` calls the caller's factory once per Python worker (the
model is loaded once and cached there) and feeds it Arrow batches of a fixed
size as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column
from pyspark.sql import types as T

from vitrine.functions import network as nn
from vitrine.session import ship_package


def apply_batch_model(
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
    features: Column,
    input_size: int,
    output_type: T.DataType = T.ArrayType(T.DoubleType()),
    batch_size: int = 96,
) -> Column:
    """A column of model outputs for a fixed-length float array column."""
    ship_package()
    udf = predict_batch_udf(make_predict_fn, return_type=output_type, batch_size=batch_size,
                            input_tensor_shapes=[[input_size]])
    return udf(features)


def network_predictor(spec: nn.NetSpec, params: Broadcast) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A factory that takes a classifier's broadcast parameters and returns its probability function."""

    def make():
        weights = nn.split_params(spec, params.value)

        def predict(x: np.ndarray) -> np.ndarray:
            return nn.forward(spec, weights, nn.Batch(len(x), x=np.asarray(x, dtype=np.float32)))[0].round(12)

        return predict

    return make
