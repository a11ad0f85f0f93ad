"""Decode GTFS-Realtime response bodies into nested rows.

Spark's `from_protobuf` needs a jar that is not part of its distribution, so tasks parse the
bodies with the `protobuf` package and return Arrow batches. All further work runs in the JVM.
"""

from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, transform, when

from lateline.functions.ids import id_or_empty
from lateline.scaling.repeats import deduplicate_by_key
from lateline.sources.tasks import replace_content_field, register_module_by_value

try:
    from google.protobuf import descriptor_pb2, message, message_factory
except ImportError:
    descriptor_pb2 = message = message_factory = None

register_module_by_value(__name__)

# The subset of the GTFS-Realtime specification that is read: name, number and type of each field.
# Enums are read as integers, so that values added to the standard do not cause errors.
_MESSAGE_DEFINITIONS = {
    "FeedMessage": [("header", 1, "FeedHeader"), ("entity", 2, "repeated FeedEntity")],
    "FeedHeader": [("gtfs_realtime_version", 1, "string"), ("timestamp", 3, "uint64")],
    "FeedEntity": [("id", 1, "string"), ("trip_update", 3, "TripUpdate")],
    "TripUpdate": [
        ("trip", 1, "TripDescriptor"),
        ("stop_time_update", 2, "repeated StopTimeUpdate"),
    ],
    "TripDescriptor": [
        ("trip_id", 1, "string"),
        ("start_date", 3, "string"),
        ("schedule_relationship", 4, "int32"),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "uint32"),
        ("arrival", 2, "StopTimeEvent"),
        ("departure", 3, "StopTimeEvent"),
        ("stop_id", 4, "string"),
        ("schedule_relationship", 5, "int32"),
    ],
    "StopTimeEvent": [("delay", 1, "int32"), ("time", 2, "int64")],
}

# Enum values of `schedule_relationship` at the trip and stop level.
TRIP_SCHEDULE_RELATIONSHIPS = {"SCHEDULED": 0, "ADDED": 1, "CANCELED": 3}
STOP_SCHEDULE_RELATIONSHIPS = {"SCHEDULED": 0, "SKIPPED": 1, "NO_DATA": 2}

# Approximate number of body bytes that a task parses and holds in memory at a time.
_BYTES_PER_CHUNK = 1 << 20

_NO_BODY_ERROR = "the answer has no body"


def _build_entities_type(
    trip_fields: dict[str, pa.DataType], update_fields: dict[str, pa.DataType]
) -> pa.DataType:
    trip_update = {
        "trip": pa.struct(trip_fields),
        "stop_time_update": pa.list_(pa.struct(update_fields)),
    }
    return pa.list_(pa.struct({"trip_update": pa.struct(trip_update)}))


_DELAY_TYPE = pa.struct({"delay": pa.int32()})
_EVENT_TYPE = pa.struct({"delay": pa.int32(), "time": pa.int64()})
_TRIP_DESCRIPTOR_FIELDS = {
    "trip_id": pa.string(),
    "start_date": pa.string(),
    "schedule_relationship": pa.int32(),
}

# The field projections that can be decoded. Decoding time grows with the number of fields.
DELAY_FIELDS = _build_entities_type(
    {"trip_id": pa.string()},
    {"stop_id": pa.string(), "arrival": _DELAY_TYPE, "departure": _DELAY_TYPE},
)
SCHEDULE_RELATIONSHIP_FIELDS = _build_entities_type(
    _TRIP_DESCRIPTOR_FIELDS, {"schedule_relationship": pa.int32()}
)
ALL_FIELDS = _build_entities_type(
    _TRIP_DESCRIPTOR_FIELDS,
    {
        "stop_id": pa.string(),
        "stop_sequence": pa.int64(),
        "schedule_relationship": pa.int32(),
        "arrival": _EVENT_TYPE,
        "departure": _EVENT_TYPE,
    },
)


def _build_feed_message_class() -> type:
    """Build the `FeedMessage` class, using proto3 with optional fields to enforce UTF-8 strings."""
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="realtime.proto", syntax="proto3"
    )
    for message_name, fields in _MESSAGE_DEFINITIONS.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for name, number, type_spec in fields:
            field = message_proto.field.add(
                name=name, number=number, label="LABEL_OPTIONAL"
            )
            type_name = type_spec.removeprefix("repeated ")
            if type_name != type_spec:
                field.label = field.LABEL_REPEATED
            if type_name in _MESSAGE_DEFINITIONS:
                field.type, field.type_name = field.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field.Type.Value(f"TYPE_{type_name.upper()}")
                field.proto3_optional, field.oneof_index = True, len(
                    message_proto.oneof_decl
                )
                message_proto.oneof_decl.add(name=f"_{name}")
    return message_factory.GetMessages([file_proto])["FeedMessage"]


def _build_null_mask(messages: list) -> pa.Array:
    return pa.array([msg is None for msg in messages], pa.bool_())


def _build_field_array(parents: list, name: str, data_type: pa.DataType) -> pa.Array:
    """Extract a field from messages into an Arrow array; null where it or its parent is missing."""
    if pa.types.is_list(data_type):
        lists = [() if parent is None else getattr(parent, name) for parent in parents]
        offsets = pa.array(accumulate(map(len, lists), initial=0), pa.int32())
        items = _build_struct_array(
            list(chain.from_iterable(lists)), data_type.value_type
        )
        return pa.ListArray.from_arrays(offsets, items, mask=_build_null_mask(parents))
    values = [
        getattr(parent, name) if parent is not None and parent.HasField(name) else None
        for parent in parents
    ]
    return (
        _build_struct_array(values, data_type)
        if pa.types.is_struct(data_type)
        else pa.array(values, data_type)
    )


def _build_struct_array(messages: list, struct_type: pa.DataType) -> pa.Array:
    children = [
        _build_field_array(messages, field.name, field.type) for field in struct_type
    ]
    return pa.StructArray.from_arrays(
        children, fields=list(struct_type), mask=_build_null_mask(messages)
    )


def _parse_response(
    message_class: type, status: int | None, body: bytes | None
) -> tuple[object, str | None]:
    """Parse a response, returning `(message, None)` on success or `(None, reason)` on failure."""
    if status is None:
        return None, "no answer from the server"
    if status >= 400:
        return None, f"HTTP status {status}"
    if body is None:
        return None, _NO_BODY_ERROR
    try:
        return message_class.FromString(body), None
    except (message.DecodeError, UnicodeDecodeError):
        return None, "the body is not a GTFS-Realtime message"


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch each time the cumulative body size reaches `_BYTES_PER_CHUNK`."""
    start = size = 0
    for end, body in enumerate(batch["content"], start=1):
        size += body.as_buffer().size if body.is_valid else 0
        if size >= _BYTES_PER_CHUNK or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def _count_updates(feed) -> int | None:
    if feed is None:
        return None
    return sum(len(entity.trip_update.stop_time_update) for entity in feed.entity)


def decode_responses(
    responses: DataFrame, fields: pa.DataType | None = DELAY_FIELDS
) -> DataFrame:
    """Replace each response's `content` with `error`, `n_updates` and the nested `entity` array.

    `error` holds the failure reason if a response has no status, a status of 400 or above, or a
    body that is not a well-formed message. Missing fields are null. `fields` selects what `entity`
    contains; with None the bodies are only validated. Rows map one to one, without a shuffle, so
    this also works on streams.
    """
    if message_factory is None:
        raise ImportError("Decoding realtime messages needs the protobuf package.")
    added_fields = {"error": pa.string(), "n_updates": pa.int64()}
    if fields is not None:
        added_fields["entity"] = fields

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_class = _build_feed_message_class()
        for chunk in chain.from_iterable(map(_split_batch, batches)):
            raw_responses = zip(
                chunk["http_status"].to_pylist(), chunk["content"].to_pylist()
            )
            feeds, errors = zip(
                *(
                    _parse_response(message_class, *response)
                    for response in raw_responses
                )
            )
            decoded = (
                chunk.drop_columns("content")
                .append_column("error", pa.array(errors, pa.string()))
                .append_column(
                    "n_updates", pa.array(map(_count_updates, feeds), pa.int64())
                )
            )
            if fields is not None:
                decoded = decoded.append_column(
                    "entity", _build_field_array(feeds, "entity", fields)
                )
            yield decoded

    return responses.mapInArrow(
        decode_batches, replace_content_field(responses, pa.schema(added_fields))
    )


def classify_failure() -> Column:
    """Classify a decoded response that has an `error` into one of four failure categories."""
    return (
        when(isnull("http_status"), "no_answer")
        .when(col("http_status") >= 400, "refused")
        .when(col("error") == _NO_BODY_ERROR, "no_body")
        .otherwise("malformed")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `snapshot_id`. Duplicates are copies, so any one can be kept."""
    return deduplicate_by_key(responses, "snapshot_id")


def _with_default_ids(entity: Column) -> Column:
    trip_update = entity["trip_update"]
    trip = struct(id_or_empty(trip_update["trip"]["trip_id"]).alias("trip_id"))
    updates = transform(
        trip_update["stop_time_update"],
        lambda update: update.withField("stop_id", id_or_empty(update["stop_id"])),
    )
    filled_update = struct(trip.alias("trip"), updates.alias("stop_time_update"))
    return struct(when(trip_update.isNotNull(), filled_update).alias("trip_update"))


def decode_snapshots(responses: DataFrame) -> DataFrame:
    """Decode one nested row per poll. Missing ids become ""; missing events and delays are null."""
    decoded = decode_responses(deduplicate_responses(responses))
    # The cast keeps all fields nullable; Arrow rejects non-nullable fields inside a null struct.
    entities = transform("entity", _with_default_ids).cast(
        decoded.schema["entity"].dataType
    )
    failed = isnotnull("error").alias("failed")
    return decoded.select(
        "snapshot_id", "captured_at", failed, entities.alias("entity"), "error"
    )
