"""Statistical, machine learning and iterative models for grouping, outlier detection, forecasting and pricing."""
