"""Operators: functions from DataFrames to DataFrames, built from Spark expressions."""
