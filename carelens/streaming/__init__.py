"""Structured Streaming versions of the landing and rollup jobs.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted at any point without losing or repeating rows.
"""
