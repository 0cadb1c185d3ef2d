"""casewatch: Spark-native analytics for disease-surveillance case notifications.

Raw delimited feed -> typed case table -> weekly and yearly marts -> rankings,
report datasets and data-quality checks, all expressed as DataFrame operations
that Spark plans, optimises and distributes.
"""

__version__ = "0.1.0"
