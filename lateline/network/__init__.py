"""Graph algorithms on stations and runs.

Each iterates joins and aggregations until convergence, with no iteration limit. Intermediate state
is materialized as a table in the shared directory, so losing an executor costs only one iteration.
"""
