"""Structured Streaming jobs.

Every job reads a message stream (Kafka, or a folder of landed files), keeps
its progress in a checkpoint, and writes each micro-batch idempotently into a
folder named after the batch id, so a replayed batch replaces its own output
instead of adding to it.
"""
