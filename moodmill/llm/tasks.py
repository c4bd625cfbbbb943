"""Run vectorised Python UDFs over a text column with bounded memory."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions.columns import evaluate_once
from moodmill.llm.arrays import to_byte_buffer, list_offsets, slices
from moodmill.llm.frames import unique_column_name
from moodmill.session import ship_package

SLICE_BYTES = 2 << 20
WORD_CACHE_BYTES = 4 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: str = "text") -> Column:
    """Prepare a text column for Python tasks: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and cap Arrow batches at `BATCH_BYTES`, unless a limit is already configured.

    Spark's default lets a batch of documents grow to tens of megabytes, and the JVM and Python each hold several
    off-heap copies of it. The limit does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    input_columns: Column | list[Column],
    compute: Callable[..., list[pa.Array | np.ndarray]],
    output_schema: str,
    slice_size: int = SLICE_BYTES,
    load: Callable[[], object] | None = None,
) -> DataFrame:
    """Add the columns in `output_schema` (DDL) to `df` by calling `compute` with one Arrow array per input column.

    Only `input_columns` are sent to Python. The first must hold strings or lists, and `compute` receives whole rows
    totalling about `slice_size` of its bytes or elements per call. No shuffle occurs. Existing columns with the same
    name as an output column are replaced.

    If `load` is given, its result is the first argument to `compute`. A Python worker caches it only while its tasks
    use an equal `load`, so one job's resources do not hold memory during the next job.
    """
    prepare_tasks(df.sparkSession)
    return_type = StructType.fromDDL(output_schema)
    output_names = return_type.names

    @F.arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resources = _load_resources(load)
        for batch in batches:
            first_input = batch.field(0)
            for row_slice in slices(
                (
                    list_offsets(first_input)
                    if pa.types.is_list(first_input.type)
                    else to_byte_buffer(first_input)[1]
                ),
                slice_size,
            ):
                yield pa.StructArray.from_arrays(
                    compute(*resources, *batch[row_slice].flatten()), output_names
                )
                pa.default_memory_pool().release_unused()

    result_column = unique_column_name(df, "_computed")
    result_df = df.withColumn(
        result_column, evaluate_once(compute_udf(F.struct(input_columns)))
    )
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in output_names}
    ).drop(result_column)


@lru_cache(maxsize=1)
def _load_resources(load: Callable[[], object] | None) -> tuple:
    return () if load is None else (load(),)


class WordCache:
    """Applies `compute` once per distinct word and caches the results for the first `capacity` bytes of words seen.

    Frequent words tend to appear early, so the first words seen are the most useful to cache.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = WORD_CACHE_BYTES
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        num_cached = len(self._words)
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[num_cached:].to_pylist())]
        )
        num_to_cache = (
            int(
                np.searchsorted(
                    to_byte_buffer(encoded.dictionary)[1], self._capacity, "right"
                )
            )
            - 1
        )
        self._words, self._results = (
            encoded.dictionary[:num_to_cache],
            results[:num_to_cache],
        )
        return results.take(encoded.indices[num_cached:])
