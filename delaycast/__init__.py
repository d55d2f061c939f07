"""Flight-delay analytics and prediction on Spark.

The package reads raw flight, weather, topic and submission tables, joins and featurises them,
trains and applies a decision-tree delay model, and reports on the stored predictions. Every job is
a function from DataFrames (or table paths) to DataFrames so that batch and streaming share code.

Subpackages:

* ``functions``  column expressions: trimming, number parsing, clock rendering, line encoding
* ``sources``    table readers, line parsers, JSON validation and the persistent stores
* ``operators``  joins, category dictionaries, numbering, topic checks, reports and feeds
* ``plans``      whole jobs: features, training, scoring, notebook and boards
* ``streaming``  Structured Streaming versions of the decoders, scorer and feeds
"""

__version__ = "0.1.0"
