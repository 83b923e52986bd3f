"""Structured Streaming jobs over append-only inputs, with checkpointed progress and state.

Each job writes its output through ``foreachBatch`` into an append table keyed by the
micro-batch id, so a batch replayed after a failure replaces its own rows and every
input row is reflected exactly once.
"""
