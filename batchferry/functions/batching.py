"""Re-cutting a stream of Arrow batches into batches of a fixed row count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], max_rows: int, schema: pa.Schema | None = None) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly max_rows rows, only the last one shorter.

    max_rows = 0 gathers everything into one batch.  Batches are sliced, never
    copied row by row, and at most max_rows rows are buffered at a time.
    """
    if max_rows < 0:
        raise ValueError("max_rows must be >= 0")
    if max_rows == 0:
        collected = [b for b in batches if b.num_rows]
        if collected:
            table = pa.Table.from_batches(collected, schema=schema or collected[0].schema)
            yield table.combine_chunks().to_batches()[0]
        return
    pending: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        offset = 0
        while offset < batch.num_rows:
            take = min(max_rows - held, batch.num_rows - offset)
            pending.append(batch.slice(offset, take))
            held += take
            offset += take
            if held == max_rows:
                yield _merge(pending)
                pending, held = [], 0
    if held:
        yield _merge(pending)


def _merge(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(pieces) == 1:
        return pieces[0]
    return pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]


def batch_sizes(n_rows: int, max_rows: int) -> list[int]:
    """Row counts rebatch() yields for n_rows rows."""
    if n_rows == 0:
        return []
    if max_rows == 0:
        return [n_rows]
    full, rest = divmod(n_rows, max_rows)
    return [max_rows] * full + ([rest] if rest else [])
