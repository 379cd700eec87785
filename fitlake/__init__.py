"""fitlake: gym member, workout and diet analytics on Apache Spark.

The package cleans raw gym tables (members, trainers, workout and meal logs),
derives features such as BMI and intensity scores, builds the stored summary
tables and answers reports and audits over them. Every operator is a function
from DataFrames to a DataFrame built from Spark SQL expressions, so Catalyst
plans, prunes and distributes the work.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
