"""cellarbook: catalogue reconciliation and revenue analytics on Apache Spark.

The package reconciles an ERP product extract with a web-shop post export
through a product-to-SKU link table, computes revenue per product and in
total, segments products by the z-score of their price, enforces blocking
data-quality checks and publishes a report and CSV segments.

Sub-packages:

* ``functions`` - column expressions (key normalisation, money rounding,
  strict casts).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning,
  joins, statistics, checks, diagnostics, ranking, approximations).
* ``sources`` - reading extracts and workbooks, versioned named tables,
  CSV and report sinks.
* ``plans`` - the stage jobs and the whole reconciliation composed from
  the operators.
* ``streaming`` - Structured Streaming variants that keep the per-SKU best
  post, revenue and premium segment current as export files arrive.
"""

__version__ = "0.1.0"
