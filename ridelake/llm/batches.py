"""Batches of texts of a bounded size, so that a task's memory doesn't follow the length of its texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def by_length(batches: Iterable[pd.DataFrame], characters: int = 3_000_000, column: str = "text") -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``characters``; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(batch[column].str.len().to_numpy(dtype=np.int64))
        start = 0
        while start < len(batch):
            limit = (ends[start - 1] if start else 0) + characters
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.iloc[start:end].reset_index(drop=True)
            start = end
