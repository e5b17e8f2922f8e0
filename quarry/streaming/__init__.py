"""Incremental versions of jobs on Structured Streaming.

Every stream reads a table folder as a file stream, keeps its progress in a checkpoint
folder, and writes each micro-batch to a sink log under ``_batch=<id>``. A batch that is
replayed after a failure overwrites its own folder, so restarts neither lose nor double
count. Readers resolve the log into the current table.
"""
