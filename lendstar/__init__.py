"""Installment-lending analytics on Spark.

Audits and cleans the operational tables of a buy-now-pay-later lender
(customers, merchants, products, orders, payment plans, installments and
repayments), builds a star-schema warehouse, keeps it current with batch or
Structured Streaming loads that are safe to replay, and answers portfolio,
merchant and customer questions with built-in DataFrame operations.

Layout:

* ``functions`` -- column expressions (text clean-up, exact money maths, time).
* ``sources``   -- declared schemas, table readers, staged writers.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- named jobs and reports of ``(spark, root)``.
* ``streaming`` -- Structured Streaming loads.
"""

__version__ = "0.1.0"
