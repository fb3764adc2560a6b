"""Core operators: functions that transform DataFrames or write them to tables."""
