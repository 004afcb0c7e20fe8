"""A cookbook for writing new reports.

Each recipe demonstrates one technique with a small query over the extracts in ``data_dir``,
and shows which helper to use, or that built-in Spark functionality is sufficient.
"""
