"""Structured Streaming jobs over the envelope stream.

Progress lives in each query's checkpoint folder; results live in tables
written once per micro-batch under ``batch_id=<n>`` folders, so a replayed
batch rewrites exactly what it wrote before and a restart neither loses nor
repeats a record.
"""
