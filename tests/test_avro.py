import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import wire
from wickwork.functions import avro

VALUE_STRATEGIES = {
    "boolean": st.booleans(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "long": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False),
    "double": st.floats(allow_nan=False),
    "bytes": st.binary(max_size=200),
    "string": st.text(max_size=80),
}
SCHEMA_STRATEGY = st.lists(
    st.tuples(st.sampled_from(list(VALUE_STRATEGIES)), st.sampled_from([None, 0, 1])),
    min_size=1,
    max_size=4,
).map(
    lambda specs: [avro.Field(f"f{index}", *spec) for index, spec in enumerate(specs)]
)


def records_strategy(fields):
    def value_strategy(field):
        return (
            VALUE_STRATEGIES[field.kind]
            if field.null_branch is None
            else VALUE_STRATEGIES[field.kind] | st.none()
        )

    return st.lists(st.tuples(*map(value_strategy, fields)), min_size=1, max_size=8)


@settings(deadline=None)
@given(SCHEMA_STRATEGY, st.data())
def test_encode_batch_matches_reference_and_round_trips(fields, data):
    records = data.draw(records_strategy(fields))
    bodies = avro.encode_batch([pa.array(column) for column in zip(*records)], fields)
    assert bodies.to_pylist() == [wire.encode(record, fields) for record in records]
    decoded = avro.decode_batch(bodies, fields, fields).to_pylist()
    assert [tuple(record.values()) for record in decoded] == records


@settings(deadline=None, max_examples=400)
@given(
    SCHEMA_STRATEGY,
    st.lists(st.lists(st.sampled_from(b"\x00\x01\x02\x04a\x80\xc3\xff")).map(bytes)),
)
def test_decode_batch_matches_reference_on_arbitrary_bytes(fields, bodies):
    batch = pa.array([b"sliced off", *bodies], pa.binary())[1:]
    decoded = avro.decode_batch(batch, fields, fields).to_pylist()
    assert repr(decoded) == repr([wire.decode(body, fields) for body in bodies])


def test_encodes_long_and_string_to_known_bytes():
    fields = [avro.Field("a", "long"), avro.Field("b", "string")]
    body = avro.encode_batch([pa.array([27]), pa.array(["foo"])], fields)
    assert body.to_pylist() == [b"\x36\x06foo"]


def test_record_with_null_required_field_encodes_to_null():
    bodies = avro.encode_batch([pa.array([None, 1])], [avro.Field("a", "long")])
    assert bodies.to_pylist() == [None, b"\x02"]


@pytest.mark.parametrize(
    "kind", [{"type": "array", "items": "int"}, ["int", "string"], "Other"]
)
def test_parse_schema_rejects_unsupported_types(kind):
    with pytest.raises(ValueError, match="unsupported Avro type"):
        avro.parse_schema(wire.schema_text({"a": kind}))
