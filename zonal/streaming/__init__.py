"""Structured Streaming jobs: landed rows read as a stream, applied through
``foreachBatch`` with idempotent writes, restartable from their checkpoints."""
