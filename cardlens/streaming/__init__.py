"""Restartable incremental jobs on Structured Streaming: the payments upsert, the daily
KPI mart kept current from the attempts stream, and transaction scoring with per-user
state across batches."""
