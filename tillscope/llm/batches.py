"""Cutting Arrow batches into runs of similar size, so that long texts need little memory at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 4_000_000


def runs_of_rows(batches: Iterable[pa.RecordBatch], column: int, run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in order, in runs with about ``run_bytes`` of text in ``column``; a longer text is one run."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // run_bytes
        starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
