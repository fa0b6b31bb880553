"""Structured Streaming jobs over landed log files.

Each job reads a folder where log files land, one file per micro-batch in
arrival order (file modification time), keeps its progress and state in a
checkpoint folder on shared storage, and writes its result to a warehouse
table through ``foreachBatch`` with idempotent writes, so a restart after
a failure neither loses nor repeats a file.
"""
