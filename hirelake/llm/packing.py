"""Packing of tokenized documents into training sequences, in table order.

Documents are laid end to end and cut into windows of at most ``window``
tokens.  Where to cut is a shortest-path problem: a window costs its padding,
plus a penalty if it ends inside a document.  Cuts may fall at document ends,
at sentence ends, and every ``longest_gap`` tokens where neither comes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import bpe
from .tables import text_or_empty

# What a cut costs, in tokens of padding: at a sentence end, and within a sentence.
SENTENCE_PENALTY, INSIDE_PENALTY = 4, 48
LONGEST_GAP = 64
# Tokens whose cuts are chosen together, which bounds a task's memory.
BLOCK_TOKENS = 2_000_000


def best_cuts(ends: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indices of the cuts that minimise padding plus penalties.

    ``ends`` are increasing cut positions, the last being the end of the text;
    neighbours are at most ``window`` apart.  With ``best[j] = penalty[j] +
    window - ends[j] + min(best[i] + ends[i])`` over the cuts ``i`` within one
    window before ``j``, a queue of increasing values gives each minimum in
    constant time.
    """
    queue = deque([(0.0, 0, -1)])  # best[i] + ends[i], ends[i], i
    came_from = []
    for j, (end, penalty) in enumerate(zip(ends.tolist(), penalties.tolist())):
        while end - queue[0][1] > window:
            queue.popleft()
        value, _, i = queue[0]
        came_from.append(i)
        value += penalty + window  # best[j] + ends[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    cuts, j = [], len(came_from) - 1
    while j >= 0:
        cuts.append(j)
        j = came_from[j]
    return cuts[::-1]


def cut_places(lengths: list[int], sentence_ends: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cut positions over documents laid end to end, with the penalty of each."""
    doc_ends = np.cumsum(lengths)
    soft = np.union1d(doc_ends, sentence_ends)
    starts = np.concatenate(([0], soft[:-1]))
    long = np.flatnonzero(soft - starts > gap)
    inside = [np.arange(starts[i] + gap, soft[i], gap) for i in long]
    ends = np.union1d(soft, np.concatenate(inside)) if inside else soft
    penalties = np.where(np.isin(ends, doc_ends), 0, np.where(np.isin(ends, soft), SENTENCE_PENALTY, INSIDE_PENALTY))
    return ends, penalties


def powers_of_two(n: int) -> list[int]:
    """Sizes that sum to n, each a power of two, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class _Packer:
    """Packs one partition's documents; what does not fill a window yet waits for the next documents."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_id: int):
        self.window, self.ends_sentence, self.next_id = window, ends_sentence, first_id
        self.docs: list[tuple] = []  # id, tokens before, ids, tokens of the document
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.waiting += len(ids)

    def take(self, last: bool) -> Iterator[tuple]:
        """Pieces of the windows chosen so far; the unfinished last window stays unless ``last``."""
        if not self.docs:
            return
        ids = np.concatenate([d[2] for d in self.docs])
        sentence_ends = np.flatnonzero(self.ends_sentence[np.minimum(ids, len(self.ends_sentence) - 1)]) + 1
        lengths = [len(d[2]) for d in self.docs]
        ends, penalties = cut_places(lengths, sentence_ends, min(LONGEST_GAP, self.window))
        bounds = [int(ends[i]) for i in best_cuts(ends, penalties, self.window)]
        tail = bounds[-2] if len(bounds) > 1 else 0
        if last:
            # A power of two needs no padding, so the rest is cut into such lengths.
            bounds = bounds[:-1] + (tail + np.cumsum(powers_of_two(bounds[-1] - tail))).tolist()
        else:
            bounds = bounds[:-1]
        yield from self._pieces(bounds)

    def _pieces(self, bounds: list[int]) -> Iterator[tuple]:
        doc, used, at = 0, 0, 0
        for bound in bounds:
            offset = 0
            while at < bound:
                doc_id, before, ids, total = self.docs[doc]
                n = min(bound - at, len(ids) - used)
                yield doc_id, before + used, n, total, self.next_id, offset, ids[used:used + n].tobytes()
                at, used, offset = at + n, used + n, offset + n
                if used == len(ids):
                    doc, used = doc + 1, 0
            self.next_id += 1
        rest = self.docs[doc:]
        if used:
            doc_id, before, ids, total = rest[0]
            rest[0] = (doc_id, before + used, ids[used:].copy(), total)
        self.docs, self.waiting = rest, sum(len(d[2]) for d in rest)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, folder: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``window`` tokens.

    One row per piece of a document: ``doc_id, start`` (its document's tokens
    before it), ``length, doc_tokens, sequence_id, offset`` (its place in the
    sequence) and ``ids`` (little-endian 32-bit token ids).  Every token lies in
    exactly one piece.  Sequences are meant to be padded to ``window`` unless
    their length is a power of two; each partition's rest is cut that way.  A
    NULL text counts as empty and still has its end token; repeated rows are
    packed each; other columns are ignored; an empty input gives no pieces.
    """
    file = bpe.tokenizer_file(docs.sparkSession, tokenizer, folder)
    source = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([source.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in longs), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file.value.encoder
        vocabulary = encoder.tokenizer.get_vocab()
        ends_sentence = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        ends_sentence[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        packer = _Packer(window, ends_sentence, TaskContext.get().partitionId() << 33)
        last_token = end_id.to_bytes(4, "little")

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if pieces := list(packer.take(last)):
                doc_ids, start, length, total, sequence, offset, ids = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, kind), *(pa.array(c, pa.int64()) for c in (start, length, total, sequence, offset)),
                     pa.array(ids, pa.binary())], ["doc_id", *longs, "ids"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, np.frombuffer(encoder.ids(text.as_py()) + last_token, dtype="<u4"))
                if packer.waiting >= BLOCK_TOKENS:
                    yield from rows(last=False)
        yield from rows(last=True)

    return source.mapInArrow(run, schema)
