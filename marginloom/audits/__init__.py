"""Data quality checks on the inputs and the report. They return DataFrames and never fail a job."""
