"""Benchmark decontamination by question templates.

Numbers, names and units are replaced by typed placeholders, so a question that
was copied with other numbers or names still has the same template.  Windows of
the template are hashed and joined with those of the benchmark, and so are the
plain words without regard to case, as names show only by their capitals.  For every
document and item that share windows, the replaced values are compared: a
re-parameterised copy changes them consistently, chance matches do not.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import stored, text_or_empty

WINDOW = 5
SIMILARITY = 0.8
# Words of a window that must be left as they are, or its template says nothing.
LEAST_WORDS = 3
# Shift within which the windows of an occurrence are looked for first; those missing there may lie as far off as the item is long.
DRIFT = 10
# Bits of the filter that holds the benchmark's window hashes: 2 MB, whatever the benchmark's size.
FILTER_BITS = 1 << 24
BITMAP_BITS = 32_768

# Measures that follow a number and may change with it.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees mph kmh".split())

_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?\n]")
STOP, NUMBER, UNIT, NAME, PLAIN = range(5)
# What stands in a template for each kind of replaced word.
PLACEHOLDERS = np.array([0, 3, 5, 7, 0])
# Words that one worker remembers; most others are too rare to be worth their memory and are hashed each time.
REMEMBERED = 50_000
# Characters of the documents that are searched together, so that short ones do not each pay for starting every array operation.
TOGETHER = 60_000


class _Codes(dict):
    """Token to a number that holds its kind (lowest three bits) and a hash of its form without case."""

    def __missing__(self, token: str) -> int:
        folded = token.casefold()
        if token in ".!?\n":
            kind = STOP
        elif token[0].isdigit():
            kind = NUMBER
        elif folded in UNITS:
            kind = UNIT
        else:
            kind = NAME if token[0].isupper() and token[1:].islower() else PLAIN
        code = (xxhash.xxh64_intdigest(folded.encode("utf-8", "replace")) >> 4) << 3 | kind
        if len(self) < REMEMBERED:
            self[token] = code
        return code


_CODES = _Codes()


def template(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The texts' words and templates: a code per word, the placeholder each may have, whether it is replaced, its place, its text's number, and all tokens.

    Replaced are numbers, units after a number, and capitalised words.  One that
    starts a sentence may be a name or not, so whether it is replaced is left
    open; the fourth array tells where.  Words are compared without regard to case.
    """
    tokens: list[str] = []
    ends = [0]
    for text in texts:
        tokens += _TOKEN.findall(text)
        tokens.append("\n")  # the next text starts a sentence
        ends.append(len(tokens))
    codes = np.fromiter(map(_CODES.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    kinds = codes & 7
    before = np.concatenate(([STOP], kinds[:-1]))
    replaced = (kinds == NUMBER) | ((kinds == UNIT) & (before == NUMBER)) | ((kinds == NAME) & (before != STOP))
    maybe = (kinds == NAME) & (before == STOP)
    words = np.flatnonzero(kinds != STOP)
    source = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))
    return codes[words] >> 3, PLACEHOLDERS[kinds[words]], replaced[words], maybe[words], words, source[words], tokens


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` codes."""
    n = max(len(codes) - size + 1, 0)
    codes, hashes = codes.view(np.uint64), np.zeros(n, dtype=np.uint64)
    for i in range(size):
        hashes ^= codes[i:i + n]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def windows(*texts: str, size: int = WINDOW, passes=None,
            lengths: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]], int, int]:
    """Windows of a text's template that have enough plain words, and windows of its words as they are.

    Gives numbers of texts, positions, hashes and replaced values, the number of
    windows to judge an item by, and their length.  With ``passes``, the texts are
    searched, all in the same array operations: all windows whose hash passes are
    given, and the first of a text's equal runs of each of the shorter ``lengths``.
    Without, the one text is an item: one whose template has no window with enough
    plain words is judged by its words as they are, and one shorter than a window
    by all its words at once.  Windows with a capitalised word that starts a
    sentence are hashed both ways, with it and with a placeholder.
    """
    words, placeholders, replaced, maybe, places, source, tokens = template(texts)
    length = min(size, len(words))
    n = len(words) - size + 1
    found, slots, judged = [], [], 1
    if n > 0:
        most = size - min(LEAST_WORDS, size)
        changed, open_ = (sum(which[i:i + n].astype(np.int32) for i in range(size)) for which in (replaced, maybe))
        within = source[:n] == source[size - 1:]  # no window reaches into the next text
        usable, both_ways = within & (changed <= most), within & (open_ > 0) & (changed + open_ <= most)
        if not passes:  # an item is judged by the windows that stay comparable when all its names change
            judged_by = next(w for w in (changed + open_ <= most, usable, within) if w.any())
            usable &= judged_by
        # Where nothing is replaced, the hash is that of the words as they are.
        for gone, where in ((replaced, usable & (changed > 0)), (replaced | maybe, both_ways)):
            hashes = _hashes(np.where(gone, placeholders, words), size)
            at = np.flatnonzero(where & passes(hashes) if passes else where)
            found.append((at, hashes[at]))
            slots += [[tokens[place].casefold() for place in places[p:p + size][gone[p:p + size]]] for p in at.tolist()]
        hashes = _hashes(words, size)
        as_is = np.flatnonzero(within & passes(hashes) if passes else judged_by)
        found.append((as_is, hashes[as_is]))
        judged = len(as_is)
    elif length and not passes:
        found.append((np.zeros(1, np.int64), _hashes(words, length)))
    for run in lengths:
        hashes = _hashes(words, run)
        as_is = np.flatnonzero(passes(hashes) & (source[:len(hashes)] == source[run - 1:]))
        as_is = as_is[np.lexsort((hashes[as_is], source[as_is]))]
        first = (np.diff(source[as_is], prepend=-1) != 0) | (np.diff(hashes[as_is], prepend=0) != 0)
        found.append((as_is[first], hashes[as_is[first]]))
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64), [], 0, 0
    at, hashes = map(np.concatenate, zip(*found))
    return source[at], at - np.searchsorted(source, source[at]), hashes, slots + [[]] * (len(at) - len(slots)), judged, length


def _together(texts: pa.Array, characters: int) -> Iterator[tuple[int, list[str]]]:
    """The texts in order, as many at a time as it takes to have so many characters, each time with the number of the first."""
    group, size = [], 0
    for row, text in enumerate(texts, 1):
        group.append(text.as_py())
        size += len(group[-1])
        if size >= characters or row == len(texts):
            yield row - len(group), group
            group, size = [], 0


def _window_rows(rows: DataFrame, size: int, passes=None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """``key, at, hash, slots, total, length`` of every window of ``rows`` (``key, text``) whose hash ``passes``."""
    schema = T.StructType([rows.schema["key"], T.StructField("at", T.IntegerType()), T.StructField("hash", T.LongType()),
                           T.StructField("slots", T.ArrayType(T.StringType())), T.StructField("total", T.IntegerType()),
                           T.StructField("length", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, at, hashes, slots, total, length = [], [], [], [], [], []
            for row, texts in _together(batch.column("text"), TOGETHER if passes else 0):
                own_source, own_at, own_hashes, own_slots, own_total, own_length = windows(*texts, size=size, passes=passes, lengths=lengths)
                if len(own_at):
                    source.append(own_source + row)
                    at.append(own_at)
                    hashes.append(own_hashes)
                    slots += own_slots
                    total += [own_total] * len(own_at)
                    length += [own_length] * len(own_at)
            if source:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.concatenate(source))), pa.array(np.concatenate(at), pa.int32()),
                     pa.array(np.concatenate(hashes), pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(total, pa.int32()),
                     pa.array(length, pa.int32())],
                    schema.names)

    return rows.mapInArrow(run, schema)


def _hash_filter(windows_: DataFrame):
    """A bit per benchmark hash in a table of fixed size, as a test that runs on the executors."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    maps = windows_.groupBy(F.floor(bit / BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in maps:
        table[part * (BITMAP_BITS // 8):(part + 1) * (BITMAP_BITS // 8)] = np.frombuffer(bits, dtype=np.uint8)
    shared = windows_.sparkSession.sparkContext.broadcast(table)

    def passes(hashes: np.ndarray) -> np.ndarray:
        place = hashes % FILTER_BITS
        return shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1

    return passes


def consistent_share(hits: list[dict]) -> tuple[int, bool]:
    """Item windows matched at one place of a document with one consistent set of replaced values.

    Also tells whether any value differs from the item's.
    """
    by_shift = Counter(h["at"] - h["item_at"] for h in hits)
    # The shift around which most windows match is where the item stands.
    centre = max(by_shift, key=lambda s: (sum(n for t, n in by_shift.items() if abs(t - s) <= DRIFT), -s))
    # Words put in or left out move the rest of the item: what does not match here is taken from the nearest place.
    places = [h["item_at"] for h in hits]
    reach = max(DRIFT, max(places) - min(places))
    off = [abs(h["at"] - h["item_at"] - centre) for h in hits]
    nearest: dict[int, int] = {}
    for place, distance in zip(places, off):
        nearest[place] = min(distance, nearest.get(place, distance))
    near = [h for h, distance in zip(hits, off) if distance <= DRIFT or distance == nearest[h["item_at"]] <= reach]
    seen: dict[str, Counter] = defaultdict(Counter)
    for hit in near:
        for old, new in zip(hit["item_slots"], hit["slots"]):
            seen[old][new] += 1
    chosen = {old: new.most_common(1)[0][0] for old, new in seen.items()}
    agreeing = {h["item_at"] for h in near if all(chosen[o] == n for o, n in zip(h["item_slots"], h["slots"]))}
    return len(agreeing), any(old != new for old, new in chosen.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, similarity: float = SIMILARITY,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    An item is held if at least ``similarity`` of its template windows match at
    one place of the document, word for word or with consistent values.  Result: ``doc_id,
    item_id, similarity`` and ``changed`` (numbers, names or units differ).
    Items whose template says too little are compared by their words as they
    are, and items shorter than a window are found only word for word.  NULL
    texts count as empty; items without a word or number are never found; rows that repeat an id are judged together; other columns are ignored.
    """
    items = stored(_window_rows(benchmark.select(F.col(item_id_col).alias("key"), text_or_empty(item_text_col).alias("text")), window),
                   "benchmark_windows")
    lengths = tuple(r.length for r in items.where(F.col("length") < window).select("length").distinct().collect())
    found = _window_rows(docs.select(F.col(id_col).alias("key"), text_or_empty(text_col).alias("text")), window, _hash_filter(items), lengths)
    hit = F.struct(found["at"], found["slots"], items["at"].alias("item_at"), items["slots"].alias("item_slots"))
    shared = found.join(items, found["hash"] == items["hash"]).groupBy(
        found["key"].alias("doc_id"), items["key"].alias("item_id"), items["total"]).agg(
        F.countDistinct(items["at"]).alias("matched"), F.collect_set(hit).alias("hits")).where(F.col("matched") >= similarity * F.col("total"))
    schema = T.StructType([shared.schema["doc_id"], shared.schema["item_id"], T.StructField("similarity", T.DoubleType()),
                           T.StructField("changed", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [consistent_share(h.as_py()) for h in batch.column("hits")]
            share = np.array([n for n, _ in judged], dtype=float) / batch.column("total").to_numpy()
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(share), pa.array([c for _, c in judged], pa.bool_())], schema.names)
            yield rows.filter(pa.array(share >= similarity))

    return shared.select("doc_id", "item_id", "total", "hits").mapInArrow(run, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows with the id of one that holds an item go too, a NULL id included.
    """
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col)
    leaked = stored(leaks.select(F.col("doc_id").alias(id_col)).distinct(), "leaked_documents")
    return docs.join(leaked, docs[id_col].eqNullSafe(leaked[id_col]), "left_anti")
