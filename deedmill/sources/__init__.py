"""Data sources and sinks: input tables, CSV exports, JSON checkpoints and output tables."""
