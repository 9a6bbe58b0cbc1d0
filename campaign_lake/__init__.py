"""campaign_lake: a Spark lakehouse for electoral-finance exports.

Raw exports (zipped, `;`-separated Latin-1 CSV files, or the same rows already
stored as text-only Parquet) are cleaned into a silver layer behind a data
quality gate, then rolled up onto the candidate register into a per-year wide
table (gold) whose headline figure is the cost per vote.  Every step is a
Spark DataFrame job; functions take and return DataFrames and use the
caller's session without changing its settings.
"""

__version__ = "0.1.0"
