"""Structured Streaming jobs: incremental cleaning, and summaries of each
game's sentiment and audience.

All read files as they arrive, keep their progress (and aggregation state) in a checkpoint
folder, and can be stopped and restarted at any point without losing or repeating rows.
"""
