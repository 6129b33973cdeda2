"""Selecting whole rows of a large table by what was found out about them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.words import in_slices
from scoreflow.session import stage

#: Tables of at most so many ids are broadcast (some 20 MB); larger ones are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """``ids``, written down and marked for a broadcast if it has no more than ``BROADCAST_IDS`` rows."""
    ids = stage(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def rows_where(docs: DataFrame, text_col: str, decide: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text passes.

    ``decide`` is called once in every task and returns a function from an Arrow array of texts to one truth
    value for each. Texts never leave the row they are in, so ids may be null or repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = decide()
        for batch in in_slices(batches):
            yield batch.filter(pa.array(passes(batch[text_col]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
