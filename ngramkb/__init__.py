"""ngramkb: word-prediction knowledge bases from n-gram corpora on Apache Spark.

Subpackages: ``functions`` (column expressions of the text rules),
``sources`` (tables, stage files, SequenceFiles), ``operators``
(DataFrame-to-DataFrame building blocks), ``plans`` (jobs and queries over a
folder of tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
