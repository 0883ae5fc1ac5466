"""Digests over the rows of a group, read in order and never held together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def digests_in_order(rows: DataFrame, key: str, order: Sequence[str], piece: str, separator: str) -> DataFrame:
    """(``key``, sha256): the SHA-256, in lowercase hex, of each key's texts ``piece`` joined by
    ``separator`` in the given order.

    A key's rows pass through one task one after another, so groups of any size fit in memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = separator.encode()
        now, state = None, None
        for batch in batches:
            keys, digests = [], []
            for k, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                if state is None or k != now:
                    if state is not None:
                        keys.append(now)
                        digests.append(state.hexdigest())
                    now, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update(text.encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(digests, pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_pydict({key: [now], "sha256": [state.hexdigest()]}, pa.schema([(key, batch.schema.types[0]), ("sha256", pa.string())]))

    kind = rows.schema[key].dataType.simpleString()
    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, piece).mapInArrow(hashed, f"`{key}` {kind}, sha256 string")
