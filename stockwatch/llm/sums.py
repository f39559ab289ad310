"""Numpy vectors added up over the partitions of a DataFrame."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sum_over_partitions(df: DataFrame, add: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None], size: int) -> np.ndarray:
    """The sum of the vectors that `add` fills from each partition's batches.

    Spark adds them up cell by cell, so only one vector reaches the driver, however many partitions. It comes as Arrow
    columns whatever the session's settings, as a Python object for each cell takes many times the vector's memory.
    """
    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        add(total, batches)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "part"])

    cells = df.mapInArrow(filled, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(size)
    for batch in cells.to_batches():
        total[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return total
