"""Configure and launch a streaming ingest job."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from millrace.errors import OptionError
from millrace.operators.user_function import UserFunction
from millrace.schema import Schema
from millrace.sources.topics import Topic
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.streaming.failures import start_ingest_with_error_topic
from millrace.streaming.ingest import start_ingest
from millrace.tables.address import TableAddress, dead_letter_address
from millrace.tables.dispositions import (
    CREATE_NEVER,
    WRITE_APPEND,
    WriteOptions,
    open_dead_letters,
    open_target,
)
from millrace.tables.warehouse import Warehouse


@dataclass(frozen=True)
class IngestOptions:
    """Ingest job options, validated on construction before anything is read or written.

    By default the job attaches to the topic as a new consumer and reads only messages published from
    ``start_time`` on (default: launch time). With ``use_subscription`` it reads all messages and resumes
    from that subscription's checkpoint; the default subscription name is derived from the source and table.

    The target must exist, unless ``write`` allows it to be created with ``schema``. Failures go to
    ``dead_letter_table``, which defaults to ``<table>_error_records``. They can be published to an
    ``error_topic`` instead, or dropped. ``interval`` and ``halt_before`` are passed to ``Consumer``.
    """

    source: Topic
    table: str
    use_subscription: bool = False
    subscription: str | None = None
    start_time: datetime | None = None
    dead_letter_table: str | None = None
    error_topic: Topic | None = None
    drop_failures: bool = False
    function: UserFunction | None = None
    write: WriteOptions = WriteOptions(create_disposition=CREATE_NEVER)
    schema: Schema | None = None
    interval: str | None = None
    halt_before: Callable[[int, str], bool] | None = None

    def __post_init__(self) -> None:
        if TableAddress.parse(self.table) == TableAddress.parse(self.dead_letters):
            raise OptionError("the dead-letter table must differ from the target")
        if self.error_topic and (
            self.dead_letter_table is not None or self.drop_failures
        ):
            raise OptionError(
                "failures cannot both go to an error topic and be stored or dropped"
            )
        if self.error_topic and self.source.receives_from(self.error_topic):
            raise OptionError(
                "the error topic must differ from the source, or failures would circle forever"
            )
        if self.subscription is not None and not self.use_subscription:
            raise OptionError("a subscription is named, but use_subscription is off")
        if self.write.write_disposition != WRITE_APPEND:
            raise OptionError("a stream can only append")

    @property
    def dead_letters(self) -> str:
        return dead_letter_address(self.table, self.dead_letter_table)


def launch_ingest(warehouse: Warehouse, options: IngestOptions) -> StreamJob:
    """Start an ingest job and return without blocking."""
    target = open_target(warehouse, options.table, options.write, options.schema)
    if options.use_subscription:
        start_time = None
        consumer_name = (
            options.subscription
            or hashlib.sha256(f"{options.source}>{options.table}".encode()).hexdigest()
        )
    else:
        start_time = options.start_time or datetime.now(timezone.utc)
        consumer_name = uuid4().hex
    messages = options.source.stream(warehouse.spark, start_time)
    consumer = Consumer(
        warehouse.position_folder(consumer_name),
        options.interval,
        halt_before=options.halt_before,
    )
    if options.error_topic:
        return start_ingest_with_error_topic(
            messages, consumer, target, options.error_topic, options.function
        )
    dead_letters = (
        None
        if options.drop_failures
        else open_dead_letters(warehouse, options.dead_letters)
    )
    return start_ingest(messages, consumer, target, dead_letters, options.function)
