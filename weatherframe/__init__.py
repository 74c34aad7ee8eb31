"""Spark jobs for archives of fixed-width weather-station observations.

Load raw lines into a typed observation table, classify every line
(valid, missing, bad quality, malformed, short), compute yearly and
station statistics, keep merged summaries and exports up to date, and
write the results as ordered text reports or Avro exports.
"""
