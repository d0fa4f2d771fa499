"""claimspark: a Spark-native medical-claims warehouse.

Raw claim, member and provider extracts are typed (staging), turned into a
star schema (dimensions, type-2 history, facts), loaded incrementally with a
seven-day lookback, checked for data quality and aggregated into payer,
monthly, inpatient and provider marts and dashboard reports.  Every step is a
DataFrame-to-DataFrame function so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
