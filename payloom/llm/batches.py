"""Apply NumPy and Arrow functions to a text column in chunks of bounded byte size.

Texts are never split, so a task's memory usage scales with the chunk size or its longest text, whichever is greater.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as all text operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``chunk_bytes``. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def map_text_chunks(
    text: Column | str,
    chunk_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``chunk_fn`` to each chunk of texts and return the results as a struct column matching ``schema``."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                values = chunk_fn(texts[chunk])
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Catalyst doesn't inline it into a later filter and evaluate it twice.
    return F.arrow_udf(process_batches, struct_type).asNondeterministic()(
        sanitize_text(text)
    )
