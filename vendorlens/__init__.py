"""vendorlens: procurement and sales analytics on Apache Spark.

The package turns raw extracts of a wholesaler (purchase lines, the vendor
price list, retail sales lines and vendor invoices) into one curated
vendor-by-brand table and answers the buying questions from there.  Every
analysis is a function from DataFrames to a lazy DataFrame, built from
Spark's own operators so that the same code runs on a laptop or a cluster.

Sub-packages:

* ``sources``   - raw tables, CSV extracts, ingestion and table storage
* ``operators`` - the curated summary and every analysis over it
* ``functions`` - shared column expressions, ordered statistics, formatting
* ``plans``     - end-to-end jobs: refresh, notebook run, dashboard session
* ``streaming`` - incremental ingestion and summary maintenance
"""

__version__ = "0.1.0"
