"""Word splitting, and Python UDFs that process whole texts in batches of bounded size."""

import sys
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabsift.functions.names import column

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Kana and Han characters. These scripts have no spaces between words, so each character counts as a word.
UNSPACED_SCRIPTS = r"\u3040-\u30ff\u3400-\u9fff"
# Approximate bytes of text per batch function call, so that its memory use is independent of the Arrow batch size.
SLICE_BYTES = 2 * 1024 * 1024

# Pickle UDF code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def sanitize_text(col_name: str) -> Column:
    """Return the column ``col_name`` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(col_name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def batch_text_udf(
    batch_func: Callable[[list[str]], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes a list of texts and returns one result per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(batch_func(texts[s].to_pylist()), arrow_type)
                for s in text_slices(texts)
            ]
        )

    return F.arrow_udf(process_batch, spark_type)


def scalar_text_udf(
    func: Callable[[str], object], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes a single text. See :func:`batch_text_udf`."""
    return batch_text_udf(lambda texts: [func(text) for text in texts], result_type)
