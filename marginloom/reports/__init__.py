"""Management reports built on the margin allocation and the purchase and supplier ledgers."""
