"""Structured Streaming jobs. Every output is an exactly-once file sink or an
idempotent per-batch write, each query has its own checkpoint, and a reset is a
new run id (fresh checkpoints and state)."""
