"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tokens import encoder

LIMIT = 1024


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """``docs`` without its text, with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.  No tokens
    are added at the begin or end.  A null text counts as empty and has no tokens.
    """
    rest = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            counts = [sum(map(len, encode(t.as_py() or ""))) for t in batch.column(text)]
            columns = [batch.column(c) for c in ["n_bytes", *rest]] + [pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["n_bytes", *rest, "n_tokens"])

    measured = docs.select(*rest, text, F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    schema = measured.select("n_bytes", *rest, F.lit(0).cast("bigint").alias("n_tokens")).schema
    counted = measured.mapInArrow(count, schema)
    return counted.select(*rest, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
