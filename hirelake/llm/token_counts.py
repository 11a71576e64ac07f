"""Exact token counts of whole texts, merging only the pieces that are no tokens themselves.

Before the job starts, every vocabulary string is tried on its own; those that
encode into one token are counted from then on without any merging.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import bpe
from .tables import text_or_empty


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a file of the `tokenizers` library in ``folder``.  A NULL
    text counts as empty; repeated rows are counted each; other columns of the
    input are ignored; an empty input gives an empty result.  Result:
    ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    file = bpe.tokenizer_file(docs.sparkSession, tokenizer, folder)
    whole = docs.sparkSession.sparkContext.broadcast(bpe.whole_tokens(file.value.encoder))
    source = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"),
                         F.octet_length(text_or_empty(text_col)).cast("long").alias("n_bytes"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file.value.encoder
        encoder.pieces |= {piece: number.to_bytes(4, "little") for piece, number in whole.value.items()}
        for batch in batches:
            n = pa.array([encoder.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    return source.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
