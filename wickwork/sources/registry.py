"""Avro schema lookup in a table of ``(subject, schema_version, schema_no, schema_text)``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.avro import Field, parse_schema

TRADES_SUBJECT = "trades-value"


class UnknownSubjectError(LookupError):
    """Raised when the registry has no schema for a subject."""


class RecordSchema(NamedTuple):
    """A registered schema version of a subject. ``number`` is the registry's schema ID."""

    version: int
    number: int
    fields: tuple[Field, ...]

    @property
    def header_number(self) -> int:
        """The schema ID as the unsigned 32-bit integer stored in a record header."""
        return self.number & 0xFFFFFFFF


def list_schema_versions(
    registry: DataFrame, subject: str = TRADES_SUBJECT
) -> list[RecordSchema]:
    """List a subject's versions, oldest first. There is one per release, so collecting is safe."""
    versions = registry.filter(F.col("subject") == subject).collect()
    if not versions:
        raise UnknownSubjectError(f"the schema registry has no subject {subject!r}")
    return [
        RecordSchema(row.schema_version, row.schema_no, parse_schema(row.schema_text))
        for row in sorted(versions, key=lambda row: row.schema_version)
    ]


def get_latest_schema(
    registry: DataFrame, subject: str = TRADES_SUBJECT
) -> RecordSchema:
    return list_schema_versions(registry, subject)[-1]
