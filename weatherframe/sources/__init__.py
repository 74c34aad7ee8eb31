"""Readers and writers: stored tables, raw text, text reports and Avro exports."""
