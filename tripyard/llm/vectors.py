"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that can be compared: not NULL, empty or zero, without NULL or non-finite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def by_length(column: pd.Series) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, double-precision matrix) of the usable vectors of each length, most frequent length first."""
    lengths = column.map(len).to_numpy()
    values, counts = np.unique(lengths, return_counts=True)
    groups = [np.flatnonzero(lengths == n) for n in values[np.argsort(-counts, kind="stable")]]
    return [(at, np.stack(column.iloc[at].to_numpy()).astype(np.float64)) for at in groups]
