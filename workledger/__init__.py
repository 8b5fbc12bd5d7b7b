"""workledger: employee-activity analytics on Spark.

The library covers two forms of one subject, the hours people log against
projects and departments:

* the warehouse star schema (``fact_employee_activity`` and seven ``dim_*``
  tables), with typed tables, key checks and maintenance jobs, and
* the raw lake layer (``hr_fact_table`` filed in year/month folders and its
  ``hr_dim_*`` lookups), with trailing-window reports and extracts into a
  curated layer.

Every job is a DataFrame program: callers pass storage roots and parameters,
and Spark's optimizer plans the scans, joins and shuffles.
"""

__all__ = ["schemas"]
