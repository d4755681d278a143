"""Audits and dashboard reports. Each takes feed or table DataFrames and returns a DataFrame."""
