"""The pipeline's jobs as DataFrame-to-DataFrame plans.

Each plan takes input frames and returns a lazy frame; nothing is collected.
The batch's run ID travels as a column, so many runs share one plan.
"""
