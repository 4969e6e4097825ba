"""Structured Streaming jobs: payload landing, the candle fact and the dislocation mart.

Each stream keeps its progress in a checkpoint and writes through
``foreachBatch`` with an idempotent merge, so a restart resumes without loss
and a re-executed micro-batch leaves the same tables behind.
"""
