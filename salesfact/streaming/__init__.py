"""Structured Streaming jobs: history refresh, daily totals, late-invoice flags,
ledger categories and raw line landing, all restartable from their checkpoints."""
