"""Readers and writers: declared-schema tables, Avro, keyed records and sinks."""
