"""Streaming jobs that process an input table incrementally as its files land.

Each run processes the files added since the last run with the same ``output_dir``, in micro-batches
of ``files_per_batch``, then stops and returns its table. With ``poll_seconds`` it keeps running and
polls for new files at that interval. No job uses a watermark, because a statistical office revises
figures years later and late data must never be dropped.
"""
