"""Jobs that write result tables, quarantine invalid input, export data and record a summary of row counts.

Every job takes an optional ``output_dir``, which defaults to a new directory in the shared workspace.
"""
