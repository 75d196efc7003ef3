"""Finds stretches of text that say the same words over and over.

A run is a stretch of words in which each word equals the one a period earlier, at
least ``REPEATS`` periods and ``LEAST_WORDS`` words long.  Every word of a run therefore
occurs at least ``REPEATS`` times in it.  A text is split at the words that are too rare
for that, then its parts at the words that have become too rare within them, until no
part changes.  Only the parts that are left, few and short in ordinary prose, are
searched for periods.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.llm.batches import RowBuffer, rows_of

REPEATS = 4
LEAST_WORDS = 6


def frequent_parts(words: list) -> Iterator[tuple[int, int]]:
    """The longest parts (start, end) of ``words`` in which each word occurs ``REPEATS`` times.

    A part is searched from both ends, and only the smaller side of a cut is counted
    again, so that a long text is never counted once for each cut.
    """
    waiting = [(0, len(words), Counter(words))]
    while waiting:
        start, end, counts = waiting.pop()
        while end - start >= LEAST_WORDS:
            for step in range((end - start + 1) // 2):
                if counts[words[start + step]] < REPEATS:
                    cut = start + step
                    break
                if counts[words[end - 1 - step]] < REPEATS:
                    cut = end - 1 - step
                    break
            else:
                yield start, end
                break
            counts[words[cut]] -= 1
            at_start = cut - start < end - cut
            low, high = (start, cut) if at_start else (cut + 1, end)
            for word in words[low:high]:
                counts[word] -= 1
            if high - low >= LEAST_WORDS:
                waiting.append((low, high, Counter(words[low:high])))
            start, end = (cut + 1, end) if at_start else (start, cut)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        upto = min(done + step, size)
        differs = a[done:upto] != b[done:upto]
        if differs.any():
            return done + int(differs.argmax())
        done, step = upto, 2 * step
    return size


def scan_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in an array of word numbers, each with its smallest period.

    A run of period q holds ``REPEATS`` neighbours in a row among the words 0, q, 2q, ...
    Looking at these alone first makes the search of all periods cost about as much as
    sorting the words.
    """
    size, runs = len(words), {}
    # For each word, the end of the longest run found there so far.
    reach = np.zeros(size, np.int64)
    for period in range(1, size // REPEATS + 1):
        sampled = words[::period]
        same = sampled[1:] == sampled[:-1]
        width = (REPEATS - 1) * period
        hits = np.flatnonzero(np.logical_and.reduce([same[k : len(same) - REPEATS + 2 + k] for k in range(REPEATS - 1)]))
        hits *= period
        # Inside a run of a shorter period, this period is a multiple of that one.
        hits = hits[reach[hits] <= hits + width]
        for offset in {1, period // 2, period - 1} if period > 1 else ():
            hits = hits[words[hits + offset] == words[hits + offset + period]]
        while len(hits):
            at = int(hits[0])
            start = at - _agreement(words[:at][::-1], words[period : at + period][::-1])
            end = at + period + _agreement(words[at:], words[at + period :])
            if end - start >= max(LEAST_WORDS, REPEATS * period) and (start, end) not in runs:
                runs[start, end] = period
                np.maximum(reach[start:end], end, out=reach[start:end])
            hits = hits[hits > max(at, end - period)]
    return [(start, end - start, period) for (start, end), period in runs.items()]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period."""
    runs = []
    for low, high in frequent_parts(words):
        numbers: dict = {}
        part = np.array([numbers.setdefault(word, len(numbers)) for word in words[low:high]])
        runs += [(low + start, length, period) for start, length, period in scan_periods(part)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per input row: doc_id, runs and ``collapsed``, the text with each run said once.

    ``documents`` needs doc_id and text; other columns are ignored.  Words are what white
    space separates.  ``runs`` has the start (a word's number from 0), length and smallest
    period of every run, none of which a neighbouring word could extend.  ``collapsed``
    leaves out the words after the first period of any run and joins the others by one
    blank.  A null, empty or blank text has no runs and collapses to an empty text;
    repeated rows are judged each for itself.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.binary())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(schema, 256)
        for doc_id, text in rows_of(batches):
            words = (text or b"").split()
            runs = find_runs(words)
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            said = [words[k] for k in np.flatnonzero(kept)] if runs else words
            rows = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            yield from out.add(doc_id, rows, b" ".join(said))
        yield from out.flush()

    columns = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    texts = documents.selectExpr("cast(doc_id as long) as doc_id", "cast(text as binary) as text")
    return texts.mapInArrow(collapse, columns).selectExpr("doc_id", "runs", "cast(collapsed as string) as collapsed")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the run said most often, and digests of all runs and of the collapsed text.

    Of runs said equally often, the one with the smallest start and then period counts.
    """
    most = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("_most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_most.start",
        "_most.length",
        "_most.period",
        F.expr("(1000 * _most.length) div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
