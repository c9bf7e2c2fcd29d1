"""learnlytics: a PySpark analytics engine for online-learning platforms.

Batch jobs turn raw logs and tables into cleaned tables, wide tables,
payment history and daily reports; streaming jobs keep running totals
over event topics.  Every operator is a DataFrame-to-DataFrame function.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
