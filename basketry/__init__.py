"""basketry: online-shop analytics as Spark jobs.

Sales and revenue reports, product search, recommendations, category
hierarchies, derived tables, integrity checks, guarded batch updates, dump
loading and bulk test-data generation over a shop's customers, products,
categories, orders and order lines, written with Spark's DataFrame API.

Subpackages:

* ``functions``  column expressions (text folding, words, money, dates)
* ``sources``    declared schemas, readers, dump loading, generators, storage
* ``operators``  the reports and jobs, as functions of DataFrames
* ``plans``      ready-to-run jobs over a folder of shop tables
* ``streaming``  the same jobs kept current from streams of new rows
"""

__version__ = "0.2.0"
