"""Structured Streaming jobs: publisher, consumer and running aggregates.

Each job can run as a long-lived query on a processing-time trigger or,
for bounded input, with `availableNow` so it processes everything present
in checkpointed micro-batches and stops.
"""
