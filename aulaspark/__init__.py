"""School-records analytics on Spark.

Report cards, score sheets, year-end results, tuition schedules, balances, receipts, timetables, directories and
login histories for every student at once, plus batch jobs that apply the school's write feed to its tables.
Every job is a DataFrame plan over the school's Parquet tables; see ``School`` for the entry point.
"""

from aulaspark.sources.tables import School

__all__ = ["School"]
