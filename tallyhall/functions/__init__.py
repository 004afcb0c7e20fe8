"""Column expressions shared by the reports. All use only built-in Spark functions."""
