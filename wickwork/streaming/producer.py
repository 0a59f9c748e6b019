"""The producer job, which publishes exchange messages as framed trade records."""

from pyspark.sql import DataFrame

from wickwork.functions.clock import SECOND
from wickwork.ingest.frames import validate_against_schema, with_frame
from wickwork.ingest.messages import (
    get_accepted_trades,
    classify_messages,
    get_rejected_messages,
)
from wickwork.sources.files import Location
from wickwork.sources.registry import RecordSchema
from wickwork.sources.tables import ParquetTable
from wickwork.sources.topics import Topic
from wickwork.streaming.jobs import TriggerInterval, Job, start_job

PUBLISH_INTERVAL = SECOND


def start_producer(
    messages: DataFrame,
    schema: RecordSchema,
    topic: Topic,
    quarantine: ParquetTable,
    checkpoint: Location,
    interval: TriggerInterval = PUBLISH_INTERVAL,
) -> Job:
    """Publish trades from valid messages, keyed by symbol, and quarantine invalid messages."""
    validated_messages = validate_against_schema(classify_messages(messages), schema)
    return start_job(
        checkpoint,
        interval,
        trades=topic.publish(
            with_frame(get_accepted_trades(validated_messages, "received_at"), schema)
        ),
        rejected=quarantine.append_stream(get_rejected_messages(validated_messages)),
    )
