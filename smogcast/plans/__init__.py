"""Composed plans: the feature table, forecasting, reports and the runnable jobs."""
