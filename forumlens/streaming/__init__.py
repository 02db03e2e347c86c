"""Analyses kept current as export rows arrive (Structured Streaming).

Every job reads its input as a stream, keeps its progress and state in a
checkpoint folder, and writes to a sink that tolerates replays: the parquet
file sink, or a ``foreachBatch`` writer that stores each micro-batch as its
own version of a keyed table.  A stopped job started again with the same
checkpoint continues without losing or repeating output.
"""
