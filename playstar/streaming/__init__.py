"""Structured Streaming jobs: raw log files and daily log batches read as
streams of files, with exactly-once results across restarts.

Each job reads a folder where source files land and keeps its progress in a
checkpoint folder.  Micro-batch outputs are written as warehouse segments
labelled with the batch id, so a batch replayed after a crash is recognised
and never written twice.
"""
