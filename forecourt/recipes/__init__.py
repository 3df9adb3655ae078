"""Single-step jobs that each apply one operator to a whole table.

They cover common ad hoc queries that need no model, and serve as usage examples for the operators.
"""
