"""Batch operators: functions from DataFrames to DataFrames.

None of them collects data to the driver or runs Python per row; they are
plain DataFrame plans that Catalyst optimises and Spark distributes.
"""
