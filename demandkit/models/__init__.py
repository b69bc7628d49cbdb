"""Per-fold model fits run inside Spark tasks.

Each function fits small models with NumPy, one for each set of training
rows, and returns them. Spark decides which rows reach a task (one series
and a block of consecutive origins); these helpers never see more than one
series at a time.
"""

__all__ = [
]
