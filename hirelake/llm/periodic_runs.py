"""Periodic runs: stretches of words that repeat themselves, such as looped boilerplate.

Words are compressed by recompression: rounds of block compression (a maximal
row of equal symbols becomes one) and pair compression (neighbours on two sides
of a random split of the symbols become one) give a run-length grammar in which
equal passages have equal symbols, but for a few at their edges.  How far two
positions agree is read off the grammar level by level.  Candidates lie on a
grid for every period, with steps in proportion to the period, so that every run
holds a grid point; the grammar then gives the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words that share one grammar; a longer text has a grammar of its own.
WORDS_AT_ONCE = 1 << 18
# Symbols left at which the grammar stops growing.
TOP = 32

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(32)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """64-bit names of pairs of symbols."""
    x = a * _MULTIPLIERS[0] + np.atleast_1d(b).astype(np.uint64) * _MULTIPLIERS[1]
    x ^= x >> _SHIFT
    x *= _MULTIPLIERS[2]
    return x ^ (x >> _SHIFT)


class Grammar:
    """Run-length grammar over a sequence of symbols that begins and ends with unique ones."""

    def __init__(self, symbols: np.ndarray):
        self.names = [symbols]
        self.parents: list[np.ndarray] = []
        self.firsts: list[np.ndarray] = []
        while len(self.names[-1]) > TOP:
            self._compress_blocks()
            self._compress_pairs()

    def _rise(self, starts: np.ndarray, names: np.ndarray) -> None:
        self.parents.append(np.cumsum(starts) - 1)
        self.firsts.append(np.append(np.flatnonzero(starts), len(starts)))
        self.names.append(names)

    def _compress_blocks(self) -> None:
        below = self.names[-1]
        starts = np.append(True, below[1:] != below[:-1])
        at = np.flatnonzero(starts)
        sizes = np.diff(np.append(at, len(below))).astype(np.uint64)
        names = below[at]
        self._rise(starts, np.where(sizes > 1, _mixed(names, sizes), names))

    def _compress_pairs(self) -> None:
        below = self.names[-1]
        right = _mixed(below, len(self.names)) >> np.uint64(63) == 1
        joined = ~right[:-1] & right[1:]
        starts = np.append(True, ~joined)
        names = np.where(np.append(joined, False), _mixed(below, np.append(below[1:], below[:1])), below)
        self._rise(starts, names[starts])

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on, for arrays of two different positions each."""
        a, b = i.copy(), j.copy()
        differ_at = np.full(len(i), -1)
        alive = np.arange(len(i))
        for level, (names, parents, firsts) in enumerate(zip(self.names, self.parents, self.firsts)):
            x, y = a[alive], b[alive]
            up_x, up_y = parents[x], parents[y]
            same = names[x] == names[y]
            # Inside a parent, both first walk to the end of the shorter rest of it.
            inside = same & ((firsts[up_x] != x) | (firsts[up_y] != y))
            rest_x, rest_y = firsts[up_x + 1] - x, firsts[up_y + 1] - y
            step = np.where(inside, np.minimum(rest_x, rest_y), 0)
            x, y = x + step, y + step
            rises = same & ((firsts[parents[x]] == x) & (firsts[parents[y]] == y))
            a[alive], b[alive] = np.where(rises, parents[x], x), np.where(rises, parents[y], y)
            differ_at[alive[~rises]] = level
            alive = alive[rises]
        top = self.names[-1]
        differ_at[alive] = len(self.parents)
        while len(alive):
            alive = alive[top[a[alive]] == top[b[alive]]]
            a[alive] += 1
            b[alive] += 1
        for level in range(len(self.parents) - 1, -1, -1):
            down = np.flatnonzero(differ_at > level)
            names, firsts = self.names[level], self.firsts[level]
            x, y = firsts[a[down]], firsts[b[down]]
            rest = np.minimum(firsts[a[down] + 1] - x, firsts[b[down] + 1] - y)
            blocks = level % 2 == 0
            step = np.where(names[x] == names[y], rest if blocks else 1, 0)
            a[down], b[down] = x + step, y + step
        return a - i


def _grid(symbols: np.ndarray, longest: int, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions and periods at which some words agree with those one period later.

    Words of a run agree with the next period over at least ``need`` words in a
    row.  Steps are short enough for a grid point to have ``gram`` of them ahead.
    """
    periods = np.arange(1, longest // least_periods + 1)
    need = np.maximum(least_words, least_periods * periods) - periods
    none = np.zeros(0, np.int64)
    if not len(periods):
        return none, none
    gram = max(1, int(need.min()) // 2)
    ahead = symbols[:max(0, len(symbols) - gram + 1)]
    for k in range(1, gram):
        ahead = _mixed(ahead, symbols[k:k + len(ahead)])
    found = []
    for period, step in zip(periods.tolist(), (need - gram + 1).tolist()):
        later = ahead[period::step]
        hits = np.flatnonzero(ahead[::step][:len(later)] == later)
        if len(hits):
            found.append((hits * step, np.full(len(hits), period)))
    return tuple(np.concatenate(part) for part in zip((none, none), *found))


def find_runs(sequences: list[np.ndarray], least_words: int, least_periods: int) -> list[np.ndarray]:
    """Runs of each sequence of word numbers as rows of start, length and period, in that order.

    All sequences are searched together, set apart by symbols that occur once.
    """
    sizes = np.array([len(s) for s in sequences], np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    unique = 1 + max((int(s.max()) for s in sequences if len(s)), default=0)
    symbols = np.arange(unique, unique + sizes.sum() + len(sizes) + 1, dtype=np.uint64)
    for begin, s in zip(begins, sequences):
        symbols[begin:begin + len(s)] = s
    symbols = _mixed(symbols, 0)
    at, period = _grid(symbols, int(sizes.max(initial=0)), least_words, least_periods)
    if not len(at):
        return [np.zeros((0, 3), np.int64)] * len(sequences)
    ahead = Grammar(symbols).common(at, at + period)
    end = len(symbols)
    behind = Grammar(symbols[::-1]).common(end - at, end - at - period)
    start, length = at - behind, behind + ahead + period
    long = length >= np.maximum(least_words, least_periods * period)
    # A stretch also repeats at multiples of its period: the smallest one stays.
    rows = np.unique(np.stack([start, length, period], 1)[long], axis=0)
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[:len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    owner = np.searchsorted(begins, rows[:, 0], "right") - 1
    rows[:, 0] -= begins[owner]
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(sequences))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "replace")


def _chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if chunk and size + len(words) > WORDS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def collapse_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text with one period of each left.

    Words are what ASCII white space separates.  A run is a stretch of words
    that equal those one period before, at its smallest period, of at least
    ``least_words`` words and ``least_periods`` periods, and as long as it can be.
    Result, one row per input row: ``doc_id``, ``runs`` (an array of ``start,
    length, period`` by start, then period; the first word is 0) and
    ``collapsed``, the words that no run repeats, joined by a space.  NULL counts
    as empty and has no runs; repeated rows give repeated results; other columns
    of the input are ignored; an empty input gives an empty result.  A text is
    searched as a whole, in memory in proportion to its words.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def search(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
        runs, collapsed = [], []
        for chunk in _chunks(texts):
            numbers: dict[bytes, int] = {}
            coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words)) for words in chunk]
            for words, found in zip(chunk, find_runs(coded, least_words, least_periods)):
                runs.append([dict(zip(RUN.names, row)) for row in found.tolist()])
                collapsed.append(_collapsed(words, found))
        return runs, collapsed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
        for batch in batches:
            runs, collapsed = search(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return source.mapInArrow(run, schema)
