"""Helpers for running NumPy code in Spark tasks, on Arrow chunks small enough to fit in the CPU cache."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import stayweave
from stayweave.sources.files import Location, TemporaryFolder
from stayweave.sources.scratch import get_shared_folder

# Approximate bytes of text per chunk. A longer text is never split, so its chunk exceeds this size.
_CHUNK_BYTES = 2**19
_PIECE_ROWS = 2048

_contexts_with_library: WeakSet = WeakSet()


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    piece_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_cols``, in chunks of about ``piece_bytes``."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(pc.binary_length(columns[0]).fill_null(0).to_numpy())
        boundaries = [
            0,
            *np.flatnonzero(np.diff(end_offsets // piece_bytes)) + 1,
            len(end_offsets),
        ]
        results = (
            func(*(column[start:stop] for column in columns))
            for start, stop in pairwise(boundaries)
        )
        return pa.concat_arrays(list(results))

    return apply_arrow_udf(process_batch, result_type, text, *extra_cols)


def apply_arrow_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per column."""
    _distribute_library(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), result_type)(*columns)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    _distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans batches. Assumes small groups."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _PIECE_ROWS):
            chunk = pa.concat_batches([*pending, batch.slice(offset, _PIECE_ROWS)])
            keys = chunk[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            pending = [chunk[last_group_start:]]
            if last_group_start:
                yield chunk[:last_group_start]
    yield from pending


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, j)`` with ``0 <= j < lengths[i]``, in order, as two arrays."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(stayweave.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    temp_dir = TemporaryFolder.within(
        Location(spark, get_shared_folder(spark)), "library"
    )
    zip_name = f"stayweave-{uuid4().hex}.zip"
    temp_dir.add_file(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile((temp_dir / zip_name).uri)
    _contexts_with_library.add(spark.sparkContext)
