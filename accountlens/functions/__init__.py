"""Column-level helpers: identification, time formats, numbers and JSON checks."""
