"""Structured Streaming jobs: score, upsert, parse and monitor rows as they
arrive, resuming exactly once from their checkpoints after a restart."""
