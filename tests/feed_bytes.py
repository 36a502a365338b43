"""A hand-written GTFS-realtime protobuf encoder, so the decoder is tested against an independent implementation."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

_VARINT, _LENGTH_DELIMITED, _FIXED_32 = 0, 2, 5


class Vehicle(NamedTuple):
    """A vehicle entity. Fields set to None are omitted from the encoded message."""

    trip_id: str | bytes | None = None
    route_id: str | None = None
    latitude: float | None = None
    longitude: float | None = None
    status: int | None = None
    stop_id: str | None = None
    timestamp: int | None = None


def encode_feed_message(
    entities: Iterable[Vehicle | None], header_timestamp: int | None = None
) -> bytes:
    """Encode a feed message. A None entity is encoded as an alert instead of a vehicle."""
    header = _encode_field(
        1, _encode_field(1, "2.0") + _encode_field(3, header_timestamp)
    )
    alert = _encode_field(5, _encode_field(10, "delays"))
    payloads = (
        alert if entity is None else _encode_field(4, _encode_vehicle(entity))
        for entity in entities
    )
    return header + b"".join(
        _encode_field(2, _encode_field(1, "entity id") + payload)
        for payload in payloads
    )


def as_float32(value: float) -> float:
    return struct.unpack("<f", struct.pack("<f", value))[0]


def _encode_vehicle(vehicle: Vehicle) -> bytes:
    trip = _encode_field(1, vehicle.trip_id) + _encode_field(5, vehicle.route_id)
    position = _encode_field(1, vehicle.latitude) + _encode_field(2, vehicle.longitude)
    nested = _encode_field(1, trip or None) + _encode_field(2, position or None)
    return (
        nested
        + _encode_field(4, vehicle.status)
        + _encode_field(5, vehicle.timestamp)
        + _encode_field(7, vehicle.stop_id)
    )


def _encode_field(field_number: int, value: int | float | str | bytes | None) -> bytes:
    if value is None:
        return b""
    if isinstance(value, int):
        return _encode_varint(field_number << 3 | _VARINT) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | _FIXED_32) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | _LENGTH_DELIMITED)
        + _encode_varint(len(payload))
        + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
