"""citelink: citation link prediction on Spark.

The library reads a citation graph whose nodes are papers with text
metadata, joins the metadata to both ends of candidate paper pairs,
builds TF-IDF text features, tunes a decision-tree classifier and
reports prediction quality.  Every job is a DataFrame plan: the caller
supplies the SparkSession and the input DataFrames or a folder of
Parquet tables, and gets DataFrames back.

Sub-packages:

* ``sources``   -- typed table readers and raw delimited-line parsers.
* ``functions`` -- column-level text helpers (texts, tokens, stop words).
* ``operators`` -- table-level jobs: joins, sampling, TF-IDF, similarity,
  metrics, models, validation and upserts.
* ``plans``     -- whole jobs that compose the operators over the four
  input tables, one function per named job.
* ``streaming`` -- Structured Streaming jobs over harvested citations.
"""

__version__ = "0.1.0"
