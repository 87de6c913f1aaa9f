"""Customer profitability on Spark: from raw ERP exports to margin per square metre painted."""

__version__ = "0.1.0"
