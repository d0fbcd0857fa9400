"""Re-cutting batches to a fixed size."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from batchferry.functions.batching import batch_sizes, rebatch


def pieces(sizes):
    start = 0
    for n in sizes:
        yield pa.RecordBatch.from_pydict({"x": list(range(start, start + n))})
        start += n


@given(st.lists(st.integers(0, 50), max_size=12), st.integers(0, 40))
@settings(max_examples=200, deadline=None)
def test_rebatch_sizes_and_order(sizes, max_rows):
    out = list(rebatch(pieces(sizes), max_rows))
    total = sum(sizes)
    assert [b.num_rows for b in out] == batch_sizes(total, max_rows)
    assert [v for b in out for v in b.column(0).to_pylist()] == list(range(total))


def test_layouts_of_twenty_five_thousand_rows():
    rows = [pa.RecordBatch.from_pydict({"x": list(range(25000))})]
    assert [b.num_rows for b in rebatch(iter(rows), 10000)] == [10000, 10000, 5000]
    assert [b.num_rows for b in rebatch(iter(rows), 12000)] == [12000, 12000, 1000]
    assert [b.num_rows for b in rebatch(iter(rows), 0)] == [25000]
    assert list(rebatch(iter([]), 10)) == []
