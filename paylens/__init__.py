"""paylens: FX-payments reporting on Spark.

Payments, clients, revenue targets and fee schedules go in; priced payments,
monthly summaries, corridor and client marts, dashboard datasets, audits,
feed loads and streaming monitors come out. Every job is a DataFrame plan
that Catalyst optimises; Python runs on executors only where a workbook has
to be decoded.
"""

__version__ = "0.1.0"
