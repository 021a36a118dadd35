"""crewbook: staffing and labour-cost analytics on Spark.

The library turns a worker roster, a shift ledger, shift submissions, staffing
estimates, project plans and budgets into validated ledgers and cost reports.
Every operator is a function from DataFrames to DataFrames, so jobs compose
and Catalyst plans them as a whole.

Subpackages:

* ``sources``   - declared schemas, table readers and writers.
* ``functions`` - column expressions: text cleaning, clock and date parsing,
  number parsing and money formatting.
* ``operators`` - the batch operators: costing, payroll, budgets, estimates,
  shift intake, audits and rendering.
* ``plans``     - named jobs that read a folder of tables and run operators.
* ``streaming`` - Structured Streaming versions of the intake and report jobs.
"""

__version__ = "0.1.0"
