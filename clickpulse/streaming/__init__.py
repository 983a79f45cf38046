"""Structured Streaming jobs: the transforms of ``clickpulse.operators`` wired to stream sources,
idempotent per-batch sinks and checkpoints."""
