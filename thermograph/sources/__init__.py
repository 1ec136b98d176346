"""Readers and writers: topic records, landed population files, the history
table and its relational mirror."""

from thermograph.sources.messages import (
    MESSAGE_SCHEMA, decode_messages, read_message_files, read_messages, read_messages_kafka,
)
from thermograph.sources.populations import (
    LANDED_FILE_SCHEMA, parse_population_files, read_landed_files, write_quarantine,
)
from thermograph.sources.tables import (
    HISTORY_COLUMNS, MESSAGES, POPULATION_FILES, READING_HISTORY, read_table,
)

__all__ = [
    "HISTORY_COLUMNS", "LANDED_FILE_SCHEMA", "MESSAGES", "MESSAGE_SCHEMA",
    "POPULATION_FILES", "READING_HISTORY", "decode_messages", "parse_population_files",
    "read_landed_files", "read_message_files", "read_messages", "read_messages_kafka", "read_table",
    "write_quarantine",
]
