"""Consulting firm reports: fees, raises, payroll and customer accounts.

Engagements is by far the largest table, so jobs pre-aggregate it by professional or company before
joining wherever possible. Duplicate engagement rows are counted, not deduplicated.
"""
