"""Structured Streaming jobs over landed feed files.

Sources are folders that landing processes keep adding Parquet files to.
Progress lives in a checkpoint folder; every sink is a ``foreachBatch`` that
writes the micro-batch's output under its batch id, replacing that batch's
folder, so a batch replayed after a failure is written once.  Final tables are
views over those batch outputs.
"""
