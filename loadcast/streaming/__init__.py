"""Structured Streaming jobs over the files that land in the input tables.

Readings may be revised or arrive at any time, so no watermark could bound a state store without dropping data. State
is therefore kept in warehouse tables, and a micro-batch reads only the partitions that it touches. Every micro-batch
is idempotent, so replaying one after a restart is safe.
"""
