"""Structured Streaming jobs: per-minute request metrics and payload scoring.

Both jobs write each micro-batch's output into a folder named by its batch id
(overwritten on replay), and keep their progress in a checkpoint folder, so a
restart neither loses nor repeats input: a batch replayed after a failure
rewrites the same folder with the same rows.
"""
