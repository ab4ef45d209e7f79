"""Column expressions shared by the operators: dates, labels, transaction types."""
