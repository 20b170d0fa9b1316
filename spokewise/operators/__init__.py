"""Table operators: domain-agnostic functions that take and return DataFrames.

Grouping keys are passed as ``by`` and sort order as ``order_by``. Nulls form their own group and
sort last. No operator processes a large group in a single task unless groups are marked ``bounded``.
"""
