"""Helpers for chunked text processing in Arrow UDFs, and for normalizing case and punctuation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from unstick.llm.columns import encode_utf8

# Keep chunks small: Python objects and NumPy temporaries use many times more memory than the raw text.
_CHUNK_BYTES = 1 << 20

_ASCII_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Kana and ideographs, which are written without spaces.
_CJK_CHARACTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about 1 MB from a batch of binary texts. Individual texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].to_numpy(
            zero_copy_only=False
        ).tolist()


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    text: Column | str,
    *extra_columns: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF of `return_type`, passing a list of texts and one list per extra column.

    Texts are passed as UTF-8 bytes, with nulls as empty. Each task gets its own copy of `func`, which may be stateful.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(texts, *(column[row_slice].to_pylist() for column in columns[1:]))
            for row_slice, texts in iter_text_chunks(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in a filter.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        encode_utf8(text), *extra_columns
    )


def normalized_words(text: bytes) -> list[bytes]:
    """Split text into case-folded, NFKC-normalized alphanumeric words. Each ideograph is a separate word."""
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _CJK_CHARACTER.sub(
            r" \g<0> ", _NON_ASCII_PUNCTUATION.sub(" ", normalized)
        ).encode()
    return text.translate(_ASCII_FOLD_TABLE).split()
