"""Partitioned numeric tables with 64-bit keys and vectorised aggregation and lookup.

A corpus has about as many n-grams as tokens, and one Spark row per n-gram takes several times the
size of the text. Instead, each corpus block emits one row (a packet) per partition, with its
distinct keys for that partition packed into a binary value. A block emits each key once,
regardless of frequency. Keys are sorted and delta-encoded, and responses omit them entirely.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.arrays import lengths_to_offsets, parent_indices
from quotelake.llm.frames import Columns, arrow_schema, write_table

PACKET_SCHEMA = "block long, part int, keys binary, values binary"
# Rows with a null block hold table partitions. All other rows are responses to packets.
_STORED_SCHEMA = f"{PACKET_SCHEMA}, answer binary"

# Packed column header: type code, length, bytes per value and number of distinct doubles.
_HEADER_FORMAT = "<cIBI"
_SHORT_ROW_BYTES = 2048

# Flattened values and the offsets that delimit each row.
RaggedArray = tuple[np.ndarray, np.ndarray]


class LookupResult(NamedTuple):
    """Per-key lookup results from one partition, with packet offsets in ``bounds``.

    ``ranks`` is each key's 1-based position in the partition. A missing key gets the rank of the
    preceding key and ``sums`` of zero. ``first`` is true in exactly one of the packets that
    contributed to a key. ``marked`` is passed through from the packet.
    """

    bounds: np.ndarray
    ranks: np.ndarray
    first: np.ndarray
    marked: np.ndarray
    sums: list[np.ndarray]


Responder = Callable[[LookupResult], list[RaggedArray]]


def single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into single-row batches."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse index of each input key."""
    order = np.argsort(keys)
    keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def delta_encode(sorted_values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Delta-encode ascending values, restarting at each row."""
    deltas = sorted_values - np.roll(sorted_values, 1)
    starts = offsets[offsets < len(sorted_values)]
    deltas[starts] = sorted_values[starts]
    return deltas, offsets


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Restore the values encoded by ``delta_encode``."""
    prefix_sums = np.cumsum(np.insert(deltas, 0, 0))
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def sums_by_place(places: np.ndarray, count: int, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` into ``count`` bins, using ``places`` as the bin indices."""
    return np.bincount(places, values, count).astype(values.dtype, copy=False)


def pack_columns(*columns: RaggedArray) -> list[bytes]:
    """Serialise and compress columns of doubles, booleans or non-negative integers by row.

    Values are split into byte planes, least significant first. High bytes vary far less than low
    bytes, so the planes are compressed separately unless the row is short.
    """
    codec, packed = pa.Codec("zstd"), []
    for row in zip(*(_encode_column(*column) for column in columns), strict=True):
        chunks = list(chain.from_iterable(row))
        size = sum(map(len, chunks))
        frames = chunks if size > _SHORT_ROW_BYTES else [b"".join(chunks)]
        packed.append(b"".join([size.to_bytes(4), *map(codec.compress, frames)]))
    return packed


def unpack_columns(packed: pa.Array | pa.ChunkedArray) -> list[RaggedArray]:
    """Decompress packed rows and decode their columns."""
    codec = pa.Codec("zstd")
    rows = (
        _parse_packed_row(
            codec.decompress(row[4:], int.from_bytes(row[:4]), asbytes=True)
        )
        for row in packed.to_pylist()
    )
    return [_decode_column(column) for column in zip(*rows, strict=True)]


def partition_offsets(partition_ids: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal partition ids."""
    return np.concatenate(
        [
            [0],
            np.flatnonzero(partition_ids[1:] != partition_ids[:-1]) + 1,
            [len(partition_ids)],
        ]
    )


def to_packets(
    block_id: int,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    marked: np.ndarray,
    values: list[np.ndarray],
) -> Columns:
    """Pack a block into one row per partition. The input must be sorted by partition and key."""
    offsets = partition_offsets(partition_ids)
    return {
        "block": np.full(len(offsets) - 1, block_id),
        "part": partition_ids[offsets[:-1]],
        "keys": pack_columns(delta_encode(keys, offsets)),
        "values": pack_columns(*((column, offsets) for column in [marked, *values])),
    }


def aggregate_and_look_up(
    packets_df: DataFrame, responder: Responder, path: str
) -> DataFrame:
    """Sum packets by key into a table at a new path and return one response per packet.

    A single shuffle does both, so the responses are stored alongside the table. Keys whose values
    are all zero get a response but are excluded from the table.
    """
    schema = arrow_schema(_STORED_SCHEMA)

    def aggregate_partition(packets: pa.Table) -> pa.Table:
        packets = packets.sort_by("block")
        (keys, offsets), (marked, *values) = _keys(packets), unpack_values(packets)
        unique_keys, inverse = distinct(keys)
        sums = [sums_by_place(inverse, len(unique_keys), column) for column in values]
        nonzero_indices = np.flatnonzero(
            np.any([column != 0 for column in values], axis=0)
        )
        first_indices = np.full(len(unique_keys), len(keys))
        np.minimum.at(first_indices, inverse[nonzero_indices], nonzero_indices)
        is_stored = first_indices < len(keys)
        is_first = np.zeros(len(keys), bool)
        is_first[first_indices[is_stored]] = True
        ranks = np.cumsum(is_stored)[inverse]
        table_offsets = lengths_to_offsets([is_stored.sum()])
        result = LookupResult(
            offsets, ranks, is_first, marked, [column[inverse] for column in sums]
        )
        table_row = {
            "part": packets["part"][0].as_py(),
            "keys": pack_columns(delta_encode(unique_keys[is_stored], table_offsets))[
                0
            ],
            "values": pack_columns(
                *((column[is_stored], table_offsets) for column in sums)
            )[0],
        }
        responses = _build_response_table(packets, responder(result), schema)
        return pa.concat_tables([pa.Table.from_pylist([table_row], schema), responses])

    stored_df = write_table(
        packets_df.groupBy("part").applyInArrow(aggregate_partition, _STORED_SCHEMA),
        path,
    )
    return _select_responses(stored_df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``aggregate_and_look_up``, with one row per partition."""
    stored_df = spark.read.schema(_STORED_SCHEMA).parquet(path)
    return stored_df.filter(F.col("block").isNull()).select("part", "keys", "values")


def look_up(
    packets_df: DataFrame, responder: Responder, path: str, n_sums: int
) -> DataFrame:
    """Look up packet keys in a table with ``n_sums`` sums per key, without modifying it."""
    schema = arrow_schema(_STORED_SCHEMA)

    def look_up_partition(packets: pa.Table, table: pa.Table) -> pa.Table:
        if not len(packets):
            return schema.empty_table()
        (keys, offsets), table_keys = _keys(packets), _keys(table)[0]
        ranks = np.searchsorted(table_keys, keys, side="right")
        match_indices = np.where(np.insert(table_keys, 0, 0)[ranks] == keys, ranks, 0)
        table_values = unpack_values(table) or [np.zeros(0, np.int64)] * n_sums
        sums = [np.insert(column, 0, 0)[match_indices] for column in table_values]
        result = LookupResult(
            offsets, ranks, np.zeros(len(keys), bool), unpack_values(packets)[0], sums
        )
        return _build_response_table(packets, responder(result), schema)

    grouped_table = read_table(packets_df.sparkSession, path).groupBy("part")
    return _select_responses(
        packets_df.groupBy("part")
        .cogroup(grouped_table)
        .applyInArrow(look_up_partition, _STORED_SCHEMA)
    )


def unpack_values(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Unpack ``values`` into one array per column, concatenated across rows."""
    return [values for values, _ in unpack_columns(rows["values"])]


def _keys(rows: pa.Table) -> RaggedArray:
    if not len(rows):
        return np.zeros(0, np.uint64), lengths_to_offsets([])
    ((deltas, offsets),) = unpack_columns(rows["keys"])
    return delta_decode(deltas.view(np.uint64), offsets), offsets


def _build_response_table(
    packets: pa.Table, columns: list[RaggedArray], schema: pa.Schema
) -> pa.Table:
    nulls = pa.nulls(len(packets), pa.binary())
    arrays = [packets["block"], packets["part"], nulls, nulls, pack_columns(*columns)]
    return pa.Table.from_arrays(arrays, schema=schema)


def _select_responses(stored_df: DataFrame) -> DataFrame:
    responses_df = stored_df.filter(F.col("block").isNotNull())
    return responses_df.select("block", "part", F.col("answer").alias("values"))


def _encode_column(values: np.ndarray, offsets: np.ndarray) -> Iterator[list[bytes]]:
    """Yield each row's header and byte planes. Doubles are dictionary-encoded per row."""
    type_code = values.dtype.char.encode()
    dictionaries = b""
    dict_offsets = np.zeros_like(offsets)
    if type_code == b"d":
        values, dictionaries, dict_offsets = _dictionary_encode_doubles(values, offsets)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = [plane.tobytes() for plane in _byte_planes(values, width)]
    row_ranges = zip(
        pairwise(offsets.tolist()), pairwise(dict_offsets.tolist()), strict=True
    )
    for (start, end), (dict_start, dict_end) in row_ranges:
        header = struct.pack(
            _HEADER_FORMAT, type_code, end - start, width, dict_end - dict_start
        )
        yield [
            header + dictionaries[8 * dict_start : 8 * dict_end],
            *[plane[start:end] for plane in planes],
        ]


def _dictionary_encode_doubles(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Dictionary-encode each row, returning indices, dictionary bytes and dictionary offsets."""
    global_encoded = pa.array(values).dictionary_encode()
    row_indices = parent_indices(offsets)
    row_encoded = pa.array(
        row_indices << 32 | global_encoded.indices.to_numpy()
    ).dictionary_encode()
    entries = row_encoded.dictionary.to_numpy()
    dict_offsets = lengths_to_offsets(
        np.bincount(entries >> 32, minlength=len(offsets) - 1)
    ).astype(np.int32)
    dictionaries = global_encoded.dictionary.to_numpy()[entries & 0xFFFFFFFF]
    return (
        row_encoded.indices.to_numpy() - dict_offsets[row_indices],
        dictionaries.tobytes(),
        dict_offsets,
    )


def _parse_packed_row(row: bytes) -> Iterator[tuple]:
    """Yield the type code, length, width, dictionary and byte planes of each column in a row."""
    end = 0
    while end < len(row):
        type_code, length, width, dict_size = struct.unpack_from(
            _HEADER_FORMAT, row, end
        )
        dict_start = end + struct.calcsize(_HEADER_FORMAT)
        planes_start = dict_start + 8 * dict_size
        end = planes_start + length * width
        yield type_code, length, width, row[dict_start:planes_start], row[
            planes_start:end
        ]


def _decode_column(rows: Iterable[tuple]) -> RaggedArray:
    """Decode one column from the per-row output of ``_parse_packed_row``."""
    (type_code, *_), lengths, widths, dictionaries, planes = zip(*rows, strict=True)
    values = np.zeros(
        sum(lengths), np.int32 if type_code == b"d" else type_code.decode()
    )
    for byte, plane in enumerate(_byte_planes(values, max(widths))):
        planes_with_lengths = zip(planes, lengths, strict=True)
        chunks = (
            row_planes[byte * n : (byte + 1) * n].ljust(n, b"\0")
            for row_planes, n in planes_with_lengths
        )
        plane[:] = np.frombuffer(b"".join(chunks), np.uint8)
    if type_code == b"d":
        dict_offsets = lengths_to_offsets(
            [len(dictionary) // 8 for dictionary in dictionaries]
        )
        values = np.frombuffer(b"".join(dictionaries))[
            values + np.repeat(dict_offsets[:-1], lengths)
        ]
    return values, lengths_to_offsets(lengths)


def _byte_planes(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return one strided view per byte position, least significant first."""
    return [values.view(np.uint8)[byte :: values.itemsize] for byte in range(width)]
