"""The business rules of each stage, as DataFrame transformations, from raw rows to the margin report."""
