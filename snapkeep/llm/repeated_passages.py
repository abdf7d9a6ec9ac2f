"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document.  Every
window is hashed and the hashes are counted over the corpus; the repeated
windows of a document merge into the longest intervals, whose words are
removed.  All windows are judged on the input.

How the count is spread: a window belongs to the bucket of the smallest hash
among its short inner windows.  Equal windows meet in one bucket, and
neighbouring windows mostly share one, so they travel as a run.  A passage
that fills a batch again and again is sent once per batch, so a passage in a
third of all documents does not fill one task.

Null and empty texts have no words and stay as empty texts.  Documents
shorter than a window lose nothing.  Repeated rows are documents of their
own: each makes the windows of the others repeated.  Null ids are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.word_hashes import sliding_minimum, text_parts, window_hashes, word_hashes

INNER = 8  # words of the inner windows that choose a bucket
BUCKETS_PER_TASK = 4
RUNS = "bucket int, docs array<long>, starts array<int>, sizes array<int>, hashes array<long>"
INTERVALS = "doc_key long, first int, last int"


def intervals(marked: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 positions of stretches of marked entries that do not cross ``breaks``."""
    padded = np.zeros(len(marked) + 2, bool)
    padded[1:-1] = marked
    change = padded[1:] != padded[:-1]
    inner = breaks[(breaks > 0) & (breaks < len(marked))]
    cut = inner[marked[inner] & marked[inner - 1]]
    starts = np.sort(np.concatenate([np.flatnonzero(change & padded[1:]), cut]))
    ends = np.sort(np.concatenate([np.flatnonzero(change & padded[:-1]), cut]))
    return starts, ends


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs more than once, and whether it is the first of its kind."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated, first = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
    first[order[1:][same]] = False
    repeated[order[:-1][same]] = True
    return repeated | ~first, first


def window_runs(keys: np.ndarray, texts: pa.Array, size: int, buckets: int) -> pa.RecordBatch:
    """Runs of windows of a batch by bucket.

    Windows found twice within the batch are answered here: their runs have
    no hashes.
    """
    words, bounds = word_hashes(texts)
    hashes = window_hashes(words, size)
    doc = np.repeat(np.arange(len(keys), dtype=np.int32), np.diff(bounds))[: len(hashes)]
    whole = np.arange(len(hashes)) + size <= bounds[1:][doc]
    least = sliding_minimum(window_hashes(words, min(INNER, size)), size - min(INNER, size) + 1)
    places = np.flatnonzero(whole)
    del words, whole
    hashes, doc, least = hashes[places], doc[places], least[places]
    known, new = occurrences(hashes)
    cuts = np.flatnonzero(np.diff(doc, prepend=-1) != 0)
    known_start, known_end = intervals(known, cuts)
    # A run is sent unless each of its windows has been sent from this batch before.
    run = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (least != np.roll(least, 1)))
    sizes = np.diff(np.append(run, len(hashes)))
    sent = np.logical_or.reduceat(new, run) if len(run) else np.zeros(0, bool)
    run, sizes = run[sent], sizes[sent]
    start = np.concatenate([run, known_start])
    length = np.concatenate([sizes, known_end - known_start])
    carried = np.concatenate([sizes, np.zeros(len(known_start), np.int64)])
    bucket = np.concatenate([least[run] % np.uint64(buckets), doc[known_start].astype(np.uint64) % np.uint64(buckets)])
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    start, length, carried, bucket = start[order], length[order], carried[order], bucket[order].astype(np.int32)
    taken = np.repeat(start - np.append(0, np.cumsum(carried)[:-1]), carried) + np.arange(carried.sum())
    rows = np.flatnonzero(np.diff(bucket, prepend=-1) != 0)
    by_row = np.append(rows, len(bucket))
    hash_bounds = np.append(0, np.cumsum(carried))[by_row]
    first_word = places[start] - bounds[doc[start]] if len(start) else start
    # A negative size marks a run that is known to be repeated.
    signed = np.where(carried > 0, length, -length)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[rows], pa.int32()),
            lists(keys[doc[start]] if len(start) else np.zeros(0, np.int64), by_row, pa.int64()),
            lists(first_word, by_row, pa.int32()),
            lists(signed, by_row, pa.int32()),
            lists(hashes[taken].view(np.int64), hash_bounds, pa.int64()),
        ],
        ["bucket", "docs", "starts", "sizes", "hashes"],
    )


def flat(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)


def repeated_runs(runs: pa.Table, size: int) -> pa.Table:
    """Word intervals covered by the windows of one bucket that occur more than once."""
    docs, starts, signed = flat(runs["docs"], np.int64), flat(runs["starts"], np.int64), flat(runs["sizes"], np.int64)
    hashes = flat(runs["hashes"], np.int64)
    known = signed < 0
    out_docs, out_first, out_last = [docs[known]], [starts[known]], [starts[known] - signed[known] + size - 1]
    docs, starts, lengths = docs[~known], starts[~known], signed[~known]
    if len(hashes):
        begin = np.append(0, np.cumsum(lengths)[:-1])
        first, last = intervals(occurrences(hashes)[0], begin)
        run = np.searchsorted(begin, first, "right") - 1
        out_docs.append(docs[run])
        out_first.append(starts[run] + first - begin[run])
        out_last.append(starts[run] + last - begin[run] + size - 1)
    columns = [np.concatenate(c) for c in (out_docs, out_first, out_last)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["doc_key", "first", "last"])


def repeated_intervals(docs: DataFrame, size: int) -> DataFrame:
    """(doc_key, first, last) word intervals, last excluded, for (doc_key, text) rows; intervals may overlap."""
    buckets = BUCKETS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(text_parts, batches)):
            yield window_runs(part.column(0).to_numpy(zero_copy_only=False), part.column(1), size, buckets)

    def repeated(group: pa.Table) -> pa.Table:
        return repeated_runs(group, size)

    return docs.mapInArrow(runs, RUNS).groupBy("bucket").applyInArrow(repeated, INTERVALS)


def kept_words(text: str | None, spans: list[dict] | None) -> tuple[str, int, int]:
    """Text of the words outside ``spans``, joined by single spaces, the number of words and of removed words."""
    words = (text or "").encode().split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, [s["first"] for s in spans], 1)
    np.add.at(gone, [s["last"] for s in spans], -1)
    kept = np.flatnonzero(np.cumsum(gone)[: len(words)] == 0)
    return b" ".join([words[k] for k in kept]).decode(), len(words), len(words) - len(kept)


def without_repeated_passages(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with columns kept_text, n_words and n_removed.

    Columns of these names in ``docs`` are replaced.
    """
    results = ["kept_text", "n_words", "n_removed"]
    key = F.xxhash64(docs[id_col], docs[text_col])
    found = repeated_intervals(docs.select(key.alias("doc_key"), docs[text_col].alias("text")), size)
    spans = found.groupBy("doc_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    # The text travels once, beside the other columns.
    carried = [c for c in docs.columns if c not in results and c != text_col]
    rows = docs.select(F.struct(*[docs[c] for c in carried]).alias("row"), docs[text_col].alias("text"), key.alias("doc_key"))
    rows = rows.join(spans, "doc_key", "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(text_parts, batches)):
            kept = [kept_words(t.as_py(), s.as_py()) for t, s in zip(part.column("text"), part.column("spans"))]
            arrays = [pa.array(c, t) for c, t in zip(zip(*kept), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), *arrays], ["row", "text", *results])

    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(cut, f"row {kind}, text string, kept_text string, n_words long, n_removed long")
    columns = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return out.select(*columns, *results)
