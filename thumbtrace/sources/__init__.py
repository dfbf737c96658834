"""Input readers and shared storage for tables, job records and intermediate results."""
