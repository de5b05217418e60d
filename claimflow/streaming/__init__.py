"""Standing Structured Streaming queries with checkpoints and state."""
