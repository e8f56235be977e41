"""Which keys of a large table several owners share, found without shuffling its rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bits by which keys are compared: those of the part that a key lies in, and a code of 32 bits.
KEY_BITS = 41
# Rows that a task packs together. Few at a time would leave a row for almost every key.
PACKED_ROWS = 1 << 21
CODE = np.uint64(32)


def shared_keys(rows: DataFrame) -> DataFrame:
    """(key): the first ``KEY_BITS`` bits of 64-bit keys that two owners or more have. ``rows`` holds
    keys and their owners' names. About four bytes of each row are shuffled."""

    def numbered(names: pa.ChunkedArray) -> pa.DictionaryArray:
        return pa.concat_arrays(names.chunks).dictionary_encode()

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        owners = numbered(table.column(1))
        keys = table.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - KEY_BITS)
        keys = np.unique(owners.indices.to_numpy().astype(np.uint64) << np.uint64(KEY_BITS) | keys)
        place, first = np.unique(keys >> CODE, return_index=True)
        codes = [part.tobytes() for part in np.split(keys.astype(np.uint32), first[1:])][: len(place)]
        part = (place & np.uint64((1 << KEY_BITS - 32) - 1)).astype(np.int64)
        owner = owners.dictionary.take(pa.array((place >> np.uint64(KEY_BITS - 32)).astype(np.int64)))
        return pa.record_batch([pa.array(part), owner, pa.array(codes, pa.binary())], names=["part", "owner", "codes"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACKED_ROWS:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def shared(group: pa.Table) -> pa.Table:
        codes = [np.frombuffer(part, dtype=np.uint32) for part in group["codes"].to_pylist()]
        owner = np.repeat(numbered(group["owner"]).indices.to_numpy().astype(np.uint64), [len(part) for part in codes])
        once = np.sort(np.unique(owner << CODE | np.concatenate(codes)).astype(np.uint32))
        found = np.unique(once[1:][once[1:] == once[:-1]]).astype(np.int64)
        return pa.table({"key": found | group["part"][0].as_py() << 32})

    return rows.mapInArrow(pack, "part long, owner string, codes binary").groupBy("part").applyInArrow(shared, "key long")
