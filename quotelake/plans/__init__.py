"""Logical plans for each layer: current rows, silver, the star schema and historical snapshots.

Nothing here writes data or triggers an action. Jobs materialize these plans, and ad-hoc queries evaluate them lazily.
"""
