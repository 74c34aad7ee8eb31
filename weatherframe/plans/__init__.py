"""End-to-end jobs over a tables directory, each returning its result."""
