"""Restartable streaming jobs over the landing zone.

Each job reads landed rows with Structured Streaming in arrival order,
keeps its progress and operator state in a checkpoint folder, and writes
idempotently, so a stop and restart at any point neither loses nor repeats
input.
"""
