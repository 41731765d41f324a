"""A fake Spark Kafka connector that runs inside the session and stores each topic as a directory of files."""

from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def make_fake_kafka_connector(root: Path, password: str) -> type[DataSource]:
    """Return a data source with the Kafka connector's options and schema that rejects logins without `password`."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, topic, max_offsets):
            self.topic, self.cap = topic, max_offsets
            self.values = [
                line
                for file in sorted((root / topic).iterdir())
                for line in file.read_bytes().splitlines()
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": min(start["next"] + self.cap, len(self.values))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [
                    (
                        None,
                        self.values[offset],
                        self.topic,
                        0,
                        offset,
                        datetime.now(UTC),
                    )
                    for offset in offsets
                ]
            )

    class Writer(DataSourceWriter):
        def __init__(self, topic):
            self.folder = root / topic

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            (self.folder / uuid4().hex).write_text(
                "".join(f"{row.value}\n" for row in iterator)
            )
            return WriterCommitMessage()

    class Connector(DataSource):
        def __init__(self, options):
            super().__init__(options)
            if f'password="{password}"' not in options.get(
                "kafka.sasl.jaas.config", ""
            ):
                raise PermissionError("authentication failed")

        def schema(self):
            return RECORD_SCHEMA

        def simpleStreamReader(self, schema):
            return Reader(
                self.options["subscribe"], int(self.options["maxOffsetsPerTrigger"])
            )

        def writer(self, schema, overwrite):
            return Writer(self.options["topic"])

    return Connector
