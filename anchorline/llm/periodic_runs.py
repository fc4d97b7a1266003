"""Stretches of text in which the same words come back at a fixed distance.

Texts are recompressed: neighbouring equal symbols become a block, then pairs
of symbols become one, in turn, until nothing repeats.  Equal stretches are cut
alike wherever they stand, so the levels of this grammar tell how far two
places of a text agree in a logarithmic number of steps.

A stretch that holds its period ``q`` four times also holds four neighbouring
multiples of ``q`` with the same word.  These grid places are looked up for
every period; the grammar extends them in both directions to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Recompression of a sequence of numbers, of which the last stands nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        rng = np.random.default_rng(5)
        self.symbols, self.heads, self.parents = [], [], []
        kinds, names = np.unique(symbols, return_inverse=True)
        while True:
            self.symbols.append(names)
            if len(kinds) == len(names):
                return
            if len(self.symbols) % 2:
                fresh = names[1:] != names[:-1]
            else:
                left = rng.integers(0, 2, len(kinds)).astype(bool)[names]
                fresh = ~left[:-1] | left[1:]
            heads = np.flatnonzero(np.concatenate([[True], fresh]))
            sizes = np.diff(heads, append=len(names))
            # A pair is named by both symbols, a block by its symbol and length.
            second = sizes if len(self.symbols) % 2 else np.where(sizes == 2, names[heads + sizes - 1] + 1, 0)
            self.heads.append(np.append(heads, len(names)))
            self.parents.append(np.repeat(np.arange(len(heads)), sizes))
            kinds, names = np.unique(names[heads] * (int(second.max()) + 1) + second, return_inverse=True)

    def _step(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far equal symbols at ``a`` and ``b`` lead to the next place where the parse can differ."""
        if level % 2:
            return np.ones(len(a), np.int64)
        heads, parents = self.heads[level], self.parents[level]
        return np.minimum(heads[parents[a] + 1] - a, heads[parents[b] + 1] - b)

    def agreement(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Number of equal symbols from two different places on."""
        a, b = first.copy(), second.copy()
        top = np.zeros(len(a), np.int64)
        rising = np.arange(len(a))
        for level, symbols in enumerate(self.symbols):
            top[rising] = level
            rising = rising[symbols[a[rising]] == symbols[b[rising]]]
            if not len(rising):
                break
            heads, parents = self.heads[level], self.parents[level]
            x, y = a[rising], b[rising]
            inside = (heads[parents[x]] != x) | (heads[parents[y]] != y)
            step = np.where(inside, self._step(level, x, y), 0)
            x, y = x + step, y + step
            a[rising], b[rising] = x, y
            # Both must now start a node, else one block goes on where the other ends.
            even = (heads[parents[x]] == x) & (heads[parents[y]] == y)
            rising = rising[even]
            a[rising], b[rising] = parents[a[rising]], parents[b[rising]]
        for level in range(int(top.max(initial=0)) - 1, -1, -1):
            falling = np.flatnonzero(top > level)
            symbols, heads = self.symbols[level], self.heads[level]
            x, y = heads[a[falling]], heads[b[falling]]
            step = np.where(symbols[x] == symbols[y], self._step(level, x, y), 0)
            a[falling], b[falling] = x + step, y + step
        return a - first


def grid_places(words: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where four neighbouring multiples of the period hold the same word.

    ``reach[q]`` is the end of the texts that are long enough for period ``q``.
    """
    found = []
    for q in range(1, len(reach)):
        grid = words[: reach[q] : q]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(at):
            found.append((at * q, np.full(len(at), q)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _extend(words: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """``start, end, period`` of the runs through the given places, sorted."""
    ahead, back = Grammar(words), Grammar(words[::-1])
    runs = []
    while len(at):
        # Only the first of several neighbouring places is extended; those inside its run need not be.
        first = np.ones(len(at), bool)
        first[1:] = (period[1:] != period[:-1]) | (np.diff(at) != period[1:])
        i, q = at[first], period[first]
        end = i + q + ahead.agreement(i, i + q)
        start = i - back.agreement(len(words) - i, len(words) - i - q)
        runs.append(np.stack([start, end, q], 1))
        outside = ~first & (at + period >= end[np.cumsum(first) - 1])
        at, period = at[outside], period[outside]
    found = np.concatenate(runs)
    found = found[found[:, 1] - found[:, 0] >= np.maximum(SHORTEST, REPEATS * found[:, 2])]
    found = np.unique(found, axis=0)
    # Multiples of a period give the same stretch.
    return found[np.flatnonzero(np.append(True, (found[1:, :2] != found[:-1, :2]).any(1)))] if len(found) else found


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """``start, length, period`` of every run in each list of words, by start and period."""
    none = np.zeros((0, 3), np.int64)
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= SHORTEST]
    result = [none] * len(texts)
    if not len(order):
        return result
    flat = pa.array([w for k in order for w in texts[k]], pa.binary()).dictionary_encode().indices.to_numpy()
    sizes = lengths[order]
    # Marks that stand nowhere else separate the texts.
    marks = np.cumsum(np.append(0, sizes))
    words = np.insert(flat.astype(np.int64), marks, -1 - np.arange(len(marks)))
    starts = marks[:-1] + np.arange(1, len(marks))
    periods = np.arange(sizes[0] // REPEATS + 1)
    long_enough = np.searchsorted(-sizes, -REPEATS * periods, "right")
    at, period = grid_places(words, np.append(starts, len(words))[long_enough])
    owner = np.searchsorted(starts, at, "right") - 1
    within = at + (REPEATS - 1) * period < starts[owner] + sizes[owner]
    at, period = at[within], period[within]
    # Texts without such places have no run and need no grammar.
    chosen = np.unique(owner[within])
    if not len(chosen):
        return result
    spans = np.concatenate([np.arange(starts[k] - 1, starts[k] + sizes[k]) for k in chosen] + [[len(words) - 1]])
    found = _extend(words[spans], np.searchsorted(spans, at), period)
    heads = np.cumsum(np.append(0, sizes[chosen] + 1)) + 1
    text = np.searchsorted(heads, found[:, 0], "right") - 1
    for t in np.unique(text):
        mine = found[text == t]
        rows = np.stack([mine[:, 0] - heads[t], mine[:, 1] - mine[:, 0], mine[:, 2]], 1)
        result[order[chosen[t]]] = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    return result


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def _scan(batches: Iterator[pa.RecordBatch], group_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    def solve(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts)
        kept = [b" ".join(_collapse(t, r) if len(r) else t).decode() for t, r in zip(texts, found, strict=True)]
        ends = np.cumsum([0, *map(len, found)])
        rows = np.concatenate(found)
        runs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(RUN))
        columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64())]
        columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(kept, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = (text.as_py() or "").encode()
            ids.append(doc)
            texts.append(data.split())
            held += len(data)
            if held >= group_bytes:
                yield solve(ids, texts)
                ids, texts, held = [], [], 0
        if ids:
            yield solve(ids, texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``documents`` (``doc_id``, ``text``).

    A run is a longest possible stretch of at least six words whose smallest
    period fits into it four times.  ``runs`` lists ``start`` (word number from
    0), ``length`` and ``period``, by start and period.  ``collapsed`` is the
    text with one period of each run left, its words joined by blanks.  Words
    are separated by ASCII white space; NULL and empty texts have none.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _scan, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """The number of runs in each document, the longest one, and digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.get(F.sort_array(ranked), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")
    found = periodic_runs(documents).withColumn("longest", longest)
    length, period = -F.col("longest.size"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
