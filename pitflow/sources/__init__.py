"""Readers and writers: project tables, topic records, the Avro landing zone and stored layers."""
