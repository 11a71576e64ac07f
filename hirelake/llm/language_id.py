"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to three bytes long with frozen
counts.  A text is scored by the exact number of bits that each tree would need
to code it: a byte seen after the longest context costs its share there, any
other byte costs an escape (method C) and is tried after the next shorter
context, down to equal shares for all bytes.  The language with the shortest
code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import text_or_empty

# Documents sampled per language for training.
SAMPLE_DOCS = 2_000
ORDER = 3
PADDING = b"\n" * ORDER
# Bytes scored at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 19
SLOT_BITS = 20
UNKNOWN = "und"
# Shorter texts hold too little evidence to be called noise.
NOISE_CHARS = 100


def coded(text: str) -> np.ndarray:
    """The byte windows of a lower-cased text: each byte with the three before it, as one number."""
    data = PADDING + text.lower().encode("utf-8", "replace")
    return np.ndarray((len(data) - ORDER,), dtype=">u4", buffer=data, strides=(1,))


@dataclass
class Level:
    """What all languages' trees say for contexts of one length.

    ``grams`` are the contexts with their next byte that any tree has seen and
    ``bits`` their full code lengths, one column per language; ``contexts`` and
    ``escapes`` give the cost of leaving a context for other bytes.
    """

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def __post_init__(self):
        # Direct-mapped slots answer most lookups without a binary search.
        slots = self.slot(self.grams)
        self.slot_gram = np.zeros(1 << SLOT_BITS, dtype=np.uint32)
        self.slot_row = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        order = np.argsort(-self.bits.min(axis=1), kind="stable")
        self.slot_gram[slots[order]] = self.grams[order]
        self.slot_row[slots[order]] = order

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """Row of each gram, -1 where no tree has it."""
        slots = self.slot(grams)
        rows = np.where(self.slot_gram[slots] == grams, self.slot_row[slots], -1)
        rest = np.flatnonzero(rows < 0)
        if len(rest) and len(self.grams):
            at = np.minimum(np.searchsorted(self.grams, grams[rest]), len(self.grams) - 1)
            rows[rest] = np.where(self.grams[at] == grams[rest], at, -1)
        return rows


class Model:
    """Frozen context trees of all languages."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: per language, four-byte windows and how often each was seen."""
        self.languages = sorted(counts)
        self.levels: list[Level] = []
        for length in range(ORDER + 1 if counts else 0):
            self.levels.append(self._level(length, [counts[x] for x in self.languages]))

    def _level(self, length: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> Level:
        mask = np.uint32((1 << 8 * (length + 1)) - 1)
        trees = []
        for grams, n in counts:
            own, at = np.unique(grams.astype(np.uint32) & mask, return_inverse=True)
            trees.append((own, np.bincount(at, weights=n)))
        grams = np.unique(np.concatenate([t[0] for t in trees]))
        contexts = np.unique(grams >> np.uint32(8))
        escapes = np.zeros((len(contexts), len(trees)), dtype=np.float32)
        bits = np.empty((len(grams), len(trees)), dtype=np.float32)
        shorter = self.bits(grams & np.uint32(mask >> 8), length - 1)
        for k, (own, n) in enumerate(trees):
            at = np.searchsorted(contexts, own >> np.uint32(8))
            total = np.bincount(at, weights=n, minlength=len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            seen = kinds > 0
            escapes[seen, k] = np.log2((total[seen] + kinds[seen]) / kinds[seen])
            bits[:, k] = escapes[np.searchsorted(contexts, grams >> np.uint32(8)), k] + shorter[:, k]
            bits[np.searchsorted(grams, own), k] = np.log2((total[at] + kinds[at]) / n)
        return Level(grams, bits, contexts, escapes)

    def bits(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Code length of each window's last byte, one column per language."""
        if length < 0:
            return np.full((len(grams), len(self.languages)), 8, dtype=np.float32)
        level = self.levels[length]
        rows = level.rows(grams)
        out = level.bits[rows]
        new = np.flatnonzero(rows < 0)
        if len(new):
            unseen = grams[new]
            context = unseen >> np.uint32(8)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            escape = np.where((level.contexts[at] == context)[:, None], level.escapes[at], 0)
            out[new] = escape + self.bits(unseen & np.uint32((1 << 8 * length) - 1), length - 1)
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for the whole text."""
        windows, total = coded(text), np.zeros(len(self.languages))
        for start in range(0, len(windows), BLOCK):
            total += self.bits(windows[start:start + BLOCK].astype(np.uint32)).sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str) -> tuple[str, float, float]:
        """Language, its share of the likelihood, and bits per byte; ``und`` for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        share = 1 / np.exp2(np.clip(lengths[best] - lengths, -1000, 0)).sum()
        return self.languages[best], float(share), float(lengths[best] / len(text.encode("utf-8", "replace")))


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, lang_col: str = "lang", text_col: str = "text") -> Model:
    """Count byte windows per language in a bounded random sample of labelled rows.

    About ``sample_docs`` whole texts are drawn per language.  Rows without text
    or language teach nothing; without any labelled row every text is ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    share = rows.groupBy("lang").count().select("lang", (F.lit(sample_docs) / F.col("count")).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = rows.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                grams, n = np.unique(coded(text.as_py()).astype(np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"])

    counts = sample.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = counts.sort_by("lang")
    langs = counts.column("lang").value_counts().to_pylist()
    grams, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    ends = np.cumsum([x["counts"] for x in langs], dtype=int)[:-1]
    return Model({x["values"]: own for x, *own in zip(langs, np.split(grams, ends), np.split(n, ends))})


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    One row per input row: ``doc_id, lang_pred, score`` (0 to 1) and
    ``bits_per_byte`` under the chosen language.  A NULL text, or one without a
    letter, is ``und`` with score 0; ties go to the first language in
    alphabetical order; other columns of the input are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            lang, score, bits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(bits, pa.float64())],
                schema.names)

    return source.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: Model, most_bits: float = 7.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop documents without a recognisable language, keeping all columns of the others.

    Rejected are texts without letters, and texts of ``NOISE_CHARS`` characters
    or more that the best language's tree codes no better than noise: over
    ``most_bits`` bits per byte.  A model that learned no language cannot tell,
    so every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.struct("*").alias("doc"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ((t, *shared.value.predict(t)) for t in batch.column("text").to_pylist())
            known = [lang != UNKNOWN and (bits <= most_bits or len(t) < NOISE_CHARS) or not shared.value.languages and any(map(str.isalpha, t))
                     for t, lang, _, bits in found]
            yield pa.RecordBatch.from_struct_array(batch.column("doc")).filter(pa.array(known, pa.bool_()))

    return source.mapInArrow(run, docs.schema)
