"""Finding passages that repeat themselves over and over, by seeds and diagonals.

A run is a stretch of words that repeats with some period at least three times.
Two copies of a text shifted by that period agree along a diagonal, and the
shorter the periods looked for, the shorter the agreement may be.  Periods are
therefore taken in classes, each twice as long as the one before.  For a class,
all k-grams of the least agreement that its runs guarantee are indexed.  Such a
k-gram is at least as long as the period, so its next occurrence in a run is
always one period on: neighbouring occurrences are enough, and no group of
equal k-grams is paired up in full.  Every pair is extended to both sides; a
table of how far each lag is covered keeps pairs of the same run from being
extended again.

Documents are searched one by one where they lie, without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchferry.llm.common import as_bytes, map_batches

#: A run has at least so many words, and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3

Run = tuple[int, int, int]


def numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers, equal ones alike."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)


def renumbered(pairs: np.ndarray) -> np.ndarray:
    return np.unique(pairs, return_inverse=True)[1].astype(np.int64)


def reach(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from `at` on, in steps of 1 or -1, equal those `lag` further."""
    most = len(codes) - lag - at if step > 0 else at + 1
    done, width = 0, 64
    while done < most:
        width = min(width * 2, most - done)
        first = at + done if step > 0 else at - done - width + 1
        differ = np.flatnonzero(codes[first : first + width] != codes[first + lag : first + lag + width])
        if len(differ):
            return done + int(differ[0] if step > 0 else width - 1 - differ[-1])
        done += width
    return most


def runs_of(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """All runs (start, length, smallest period) of at least min_words words and
    min_periods (3 or more) periods, by start, then period.  None can be made
    longer at either end."""
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    n, found = len(codes), []
    low, high = 0, max(1, min_words // min_periods)
    # grams[i] stands for the `size` words from i on.
    grams, size = codes, 1
    while n >= max(min_words, min_periods * (low + 1)):
        overlap = max(min_words - high, (min_periods - 1) * (low + 1))
        while 2 * size <= overlap:
            grams, size = renumbered(grams[:-size] * n + grams[size:]), 2 * size
        # Two grams that overlap make one of any length up to twice theirs.
        rest = overlap - size
        seeds = grams[: len(grams) - rest] * n + grams[rest:]
        order = np.argsort(seeds, kind="stable")
        same = seeds[order[1:]] == seeds[order[:-1]]
        if not same.any():
            # Longer grams don't repeat either.
            break
        first, lag = order[:-1][same], np.diff(order)[same]
        fits = (lag > low) & (lag <= high)
        first, lag = first[fits], lag[fits]
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        # Seeds side by side on a diagonal belong together.
        new = np.append(True, (np.diff(first) != 1) | (np.diff(lag) != 0))[: len(first)]
        covered: dict[int, int] = {}
        for at, period in zip(first[new].tolist(), lag[new].tolist(), strict=True):
            if at < covered.get(period, 0):
                continue
            start = at + 1 - reach(codes, at, period, -1)
            covered[period] = end = at + reach(codes, at, period, 1)
            if (length := end + period - start) >= max(min_words, min_periods * period):
                found.append((start, length, period))
        low, high = high, 2 * high
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that are not in any run beyond its first period."""
    if not runs:
        return words
    open_runs = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        open_runs[start + period] += 1
        open_runs[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(open_runs[:-1]) == 0).tolist()]


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equals the first, then the shortest period."""
    best = None
    for run in runs:
        if best is None or (gain := run[1] * best[2] - best[1] * run[2]) > 0 or (gain == 0 and (run[0], run[2]) < (best[0], best[2])):
            best = run
    return best


def over_texts(docs: DataFrame, function: Callable[[list[bytes], list[Run]], tuple], schema: pa.Schema, ddl: str) -> DataFrame:
    """doc_id and what function gives for the words and runs of every row's text."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text"):
            words = text.as_py().split()
            rows.append(function(words, runs_of(numbered(words))))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *schema.names])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes("text").alias("text")), each, f"doc_id long, {ddl}")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period; in words) and text, without the
    repeats of every run, for each row of docs (doc_id, text).

    Words are separated by ASCII white space and joined by one space in the
    result.  Null and empty texts have no runs and an empty text; repeated rows
    each have their own; other columns are left out.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("runs", pa.list_(run)), ("text", pa.string())])

    def shown(words: list[bytes], runs: list[Run]) -> tuple:
        return [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join(collapsed(words, runs)).decode("utf-8", "replace")

    return over_texts(docs, shown, schema, "runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """As periodic_runs(), in one small row for each of docs: doc_id, n_runs;
    start, length, period and exponent_milli (thousandths of a period) of the
    strongest run; and SHA-256 sums of the runs (a line `start,length,period`
    each) and of the text without their repeats."""
    names = ["n_runs", "start", "length", "period", "exponent_milli"]
    schema = pa.schema([(c, pa.int64()) for c in names] + [("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())])

    def digest(words: list[bytes], runs: list[Run]) -> tuple:
        best = strongest(runs)
        facts = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        return len(runs), *facts, hashlib.sha256(lines).hexdigest(), hashlib.sha256(b" ".join(collapsed(words, runs))).hexdigest()

    return over_texts(docs, digest, schema, ", ".join(f"{c} long" for c in names) + ", runs_sha256 string, collapsed_sha256 string")
