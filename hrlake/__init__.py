"""hrlake: a Spark warehouse for hiring data.

Loads department, job and hire records from CSV uploads into schema-checked
landing tables, backs them up to dated Avro snapshots and restores them, and
builds the hiring reports as clustered tables. Every step is a DataFrame plan
on stock Spark.
"""

__all__ = ["schemas", "runtime"]
