"""tabselect: attribute selection for large labelled registry tables on Spark.

The package profiles raw registry extracts, cleans and encodes them into
stratified train/validation/test splits, searches attribute subsets with a
genetic algorithm whose candidate classifiers are trained and scored by Spark
tasks, and compares many seeded search runs.

Layout:

* ``functions``  column expressions (value text, dates, categories, flags)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``sources``    readers and writers (CSV, workbooks, prepared splits, runs)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming forms of ingestion and run summaries
"""

__version__ = "0.1.0"
