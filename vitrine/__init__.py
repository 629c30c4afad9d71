"""vitrine: product-catalogue classification jobs on Spark.

The package turns a marketplace's catalogue feed, label file, image folder,
scoring logs, seller feedback and account edits into Spark DataFrame jobs:
dataset auditing and stratified splits, text and image feature extraction,
classifier training and scoring, request validation and ranking, feedback
ingestion and quality reports, in batch or as Structured Streaming queries.

Layout:

* ``sources``    declared schemas, table readers and writers
* ``functions``  column expressions and Arrow kernels (HTML, stemming, pixels)
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming forms of the feedback and scoring jobs
"""

__version__ = "0.1.0"
