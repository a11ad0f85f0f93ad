"""A minimal protobuf encoder and decoder for GTFS-Realtime, independent of the library's."""

# GTFS-Realtime field numbers and types; a list marks a repeated message.
_EVENT = {"delay": (1, int), "time": (2, int)}
_UPDATE = {
    "stop_sequence": (1, int),
    "arrival": (2, _EVENT),
    "departure": (3, _EVENT),
    "stop_id": (4, str),
    "schedule_relationship": (5, int),
}
_TRIP = {"trip_id": (1, str), "start_date": (3, str), "schedule_relationship": (4, int)}
_TRIP_UPDATE = {"trip": (1, _TRIP), "stop_time_update": (2, [_UPDATE])}
_ENTITY = {"id": (1, str), "trip_update": (3, _TRIP_UPDATE)}
_HEADER = {"gtfs_realtime_version": (1, str), "timestamp": (3, int)}
FEED = {"header": (1, _HEADER), "entity": (2, [_ENTITY])}


def _encode_varint(value: int) -> bytes:
    value %= 1 << 64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode(message: dict, schema: dict = FEED) -> bytes:
    """Encode nested dicts as protobuf. Omit None values and write bytes in string fields as is."""
    encoded = b""
    for name, value in message.items():
        number, field_type = schema[name]
        if value is None:
            continue
        if field_type is int:
            encoded += _encode_varint(number << 3) + _encode_varint(value)
            continue
        if field_type is str:
            payloads = [value if isinstance(value, bytes) else value.encode()]
        elif isinstance(field_type, list):
            payloads = [encode(item, field_type[0]) for item in value]
        else:
            payloads = [encode(value, field_type)]
        encoded += b"".join(
            _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload
            for payload in payloads
        )
    return encoded


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * i
        if byte < 128:
            return value, offset + i + 1
    raise ValueError("unfinished number")


def decode(data: bytes, schema: dict = FEED) -> dict:
    """Decode the fields present in a message into nested dicts. Raise ValueError if malformed."""
    fields_by_number = {
        number: (name, field_type) for name, (number, field_type) in schema.items()
    }
    message, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        wire_type = tag & 7
        if tag < 8 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        name, field_type = fields_by_number.get(tag >> 3, (None, None))
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
            if field_type is int:
                message[name] = value - (value >> 63 << 64)
            continue
        size, offset = (
            _read_varint(data, offset)
            if wire_type == 2
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        payload = data[offset : offset + size]
        offset = offset + size
        if offset > len(data):
            raise ValueError("cut off")
        if field_type is str:
            message[name] = payload.decode()
        elif isinstance(field_type, list):
            message.setdefault(name, []).append(decode(payload, field_type[0]))
        elif isinstance(field_type, dict):
            message[name] = decode(payload, field_type)
    return message
