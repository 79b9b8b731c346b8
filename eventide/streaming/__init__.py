"""Structured Streaming jobs: file or Kafka sources, watermarks, state, replay-safe sinks."""
