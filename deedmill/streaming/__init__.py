"""Data collection jobs built on Structured Streaming.

Each stream runner takes a streaming DataFrame, the output tables to maintain and a streaming
checkpoint directory (``progress_dir``). It processes all available data and returns; the next call
resumes from the checkpoint. Each ``stream_*`` job feeds a runner from its ``data_dir``, which is
either a data directory with a table to backfill or a landing directory.

Deals are listed months late, and a restart can redeliver them much later still, so no watermarks
are used: late data is never dropped and keys are never evicted from state.
"""
