"""Shuffle numeric columns between tasks as compressed messages instead of one row per entry.

An n-gram takes three or four bytes in a message payload (the ``parcel`` column), and ten times that
as a Spark row. The saving requires many entries per message, so each task sends to at most
``FAN_OUT`` addresses. With more addresses, messages are first routed to regions (address ranges)
and relayed from there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from quotelens.llm.arrays import releasing_memory, run_offsets

FAN_OUT = 1024

MESSAGE_SCHEMA = "address long, sender long, parcel binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "sender": pa.int64(), "parcel": pa.binary()}
)

Columns = Sequence[np.ndarray]


def pack(columns: Columns) -> bytes:
    """Serialize and compress integer or double columns, which may differ in length.

    Integers are stored as offsets from the column minimum and split into byte planes for better
    compression. Doubles are dictionary-encoded.
    """
    header, body = [len(columns)], []
    for column in columns:
        dictionary, dictionary_size = b"", -1
        if column.dtype.kind == "f":
            encoded = pa.array(column, pa.float64()).dictionary_encode()
            dictionary = encoded.dictionary.to_numpy().tobytes()
            dictionary_size = len(encoded.dictionary)
            column = encoded.indices.to_numpy()
        low, high = (int(column.min()), int(column.max())) if len(column) else (0, 0)
        byte_width = math.ceil((high - low).bit_length() / 8)
        planes = np.subtract(column, low, dtype="<i8").view(np.uint8).reshape(-1, 8).T
        header += [len(column), low, byte_width, dictionary_size]
        body += [*map(np.ascontiguousarray, planes[:byte_width]), dictionary]
    raw = b"".join(body)
    return np.array([len(raw), *header], "<i8").tobytes() + pa.compress(
        raw, "zstd", True
    )


def unpack(parcel: bytes | pa.Scalar) -> list[np.ndarray]:
    """Deserialize a payload produced by ``pack``. Integer columns are returned as int64."""
    parcel = parcel.as_buffer() if isinstance(parcel, pa.Scalar) else parcel
    raw_size, n_columns = np.frombuffer(parcel, "<i8", 2).tolist()
    header = np.frombuffer(parcel, "<i8", 4 * n_columns, 16).reshape(-1, 4)
    raw = np.frombuffer(
        pa.decompress(parcel[16 + header.nbytes :], raw_size, "zstd"), np.uint8
    )
    columns = []
    for length, low, byte_width, dictionary_size in header.tolist():
        column = np.zeros(length, "<i8")
        for plane in column.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            plane[:], raw = raw[:length], raw[length:]
        column += low
        if dictionary_size >= 0:
            column = raw[: 8 * dictionary_size].view("<f8")[column]
            raw = raw[8 * dictionary_size :]
        columns.append(column)
    return columns


def build_message_table(rows: Sequence[tuple[int, int, Columns]]) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` table from ``(address, sender, columns)`` tuples."""
    columns = [
        [row[0] for row in rows],
        [row[1] for row in rows],
        [pack(row[2]) for row in rows],
    ]
    return pa.table(columns, schema=_MESSAGE_ARROW_SCHEMA)


def merge_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack the messages and concatenate their columns in sender order."""
    payloads = map(unpack, messages.sort_by("sender")["parcel"])
    return [np.concatenate(chunks) for chunks in zip(*payloads, strict=True)]


def map_payloads(
    messages: DataFrame, func: Callable[[int, Columns], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's ``address`` and unpacked ``parcel``, and return its rows."""

    @releasing_memory
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, payload in zip(*batch.columns, strict=True):
                yield from func(address.as_py(), unpack(payload)).to_batches()

    return messages.select("address", "parcel").mapInArrow(map_batches, schema)


@dataclass(frozen=True)
class Route:
    """Route messages to addresses in ``[0, n_addresses)`` with bounded fan-out."""

    n_addresses: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def send(self, sender: int, addresses: np.ndarray, columns: Columns) -> pa.Table:
        """Build the messages that route each entry to its address. Runs inside a task."""
        return _deal(sender, addresses, columns, self._region_sizes()[0])

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle the messages produced by ``send`` and group them by destination address.

        Each relay merges one region's messages. Its fan-in equals each sender's fan-out, so it
        holds about as much data as a single sender.
        """
        sizes = self._region_sizes()
        for parent_size, size, child_size in zip(
            [self.n_addresses, *sizes], sizes, sizes[1:], strict=False
        ):
            bucketed = messages.withColumn(
                "sender", expr(f"sender DIV {math.ceil(parent_size / size)}")
            )
            relays = bucketed.groupBy("address", "sender")
            messages = relays.applyInArrow(_make_relay(child_size), MESSAGE_SCHEMA)
        return messages.groupBy("address")

    def _region_sizes(self) -> list[int]:
        """Return the number of addresses a message covers at each hop, ending with 1."""
        n_hops = 1
        while self.fan_out**n_hops < self.n_addresses:
            n_hops += 1
        branching_factor = math.ceil(self.n_addresses ** (1 / n_hops))
        return [branching_factor**hop for hop in reversed(range(n_hops))]


def _deal(
    sender: int, addresses: np.ndarray, columns: Columns, region_size: int
) -> pa.Table:
    regions = addresses
    if region_size > 1:
        regions, columns = addresses // region_size, [addresses, *columns]
    if (regions[1:] < regions[:-1]).any():
        order = np.argsort(
            regions.astype(np.min_scalar_type(regions.max())), kind="stable"
        )
        regions, columns = regions[order], [column[order] for column in columns]
    runs = pairwise(run_offsets(regions).tolist())
    return build_message_table(
        [
            (regions[start], sender, [column[start:end] for column in columns])
            for start, end in runs
        ]
    )


def _make_relay(region_size: int) -> Callable[[pa.Table], pa.Table]:
    def forward_messages(messages: pa.Table) -> pa.Table:
        addresses, *columns = merge_messages(messages)
        return _deal(messages["sender"][0].as_py(), addresses, columns, region_size)

    return forward_messages
