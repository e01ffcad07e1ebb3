"""Rows that no other row beats in several measures at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Places of the rows that no other row beats: at least as high everywhere and higher somewhere."""
    order = np.lexsort(points.T[::-1])[::-1]  # a row is beaten only by rows before it
    kept = np.zeros((0, points.shape[1]))
    places = []
    for at in order:
        point = points[at]
        if not ((kept >= point).all(axis=1) & (kept > point).any(axis=1)).any():
            kept, places = np.vstack((kept, point)), [*places, at]
    return np.array(places, int)


def skyline(rows: DataFrame, high: Sequence[str], low: Sequence[str] = ()) -> DataFrame:
    """The rows that no other beats, being at least as good in all measures and better in one.

    More is better in ``high``, less in ``low``; no measure may be null.  Rows
    equal in all measures stay or go together.  Every task keeps only what is
    unbeaten among its own rows; what is left is compared at the end.
    """
    measures = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(high)]
    measures += [(-F.col(c).cast("double")).alias(f"_{len(high) + i}") for i, c in enumerate(low)]
    measured, count = rows.select("*", *measures), len(measures)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            points = np.column_stack([c.to_numpy() for c in table.columns[-count:]])
            held = table.take(unbeaten(points))
        if held:
            yield from held.combine_chunks().to_batches()

    local = measured.mapInArrow(best, measured.schema)
    return local.repartition(1).mapInArrow(best, measured.schema).select(*rows.columns)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
