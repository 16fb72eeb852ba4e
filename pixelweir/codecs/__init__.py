"""Byte-level codecs that Spark tasks use for formats with no built-in reader."""
