"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(embedding: str = "embedding") -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def matrix(embeddings: pd.Series) -> np.ndarray:
    """The vectors of one length as rows of doubles, scaled by a power of two so that no square overflows."""
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    return rows * np.exp2(-np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1].astype(np.float64))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of matching rows; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
