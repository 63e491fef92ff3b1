"""Structured Streaming jobs.  Each reads its input as a file stream with a declared schema,
keeps progress in a checkpoint and writes with idempotent upserts in ``foreachBatch``, so a
restart (or a replayed micro-batch) neither loses nor repeats rows."""
