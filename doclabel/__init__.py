"""doclabel: word statistics and two-class word-count text classification on Spark.

The library reads a log of corpus file reads, keeps the newest version of every
document, counts terms per class and per document, trains an add-one smoothed
multinomial bag-of-words model stored as ordinary tables, scores documents with
distributed joins and reports confusion counts with precision, recall, F1 and
accuracy.  Every step is a DataFrame transformation; nothing is collected to
the Spark driver except bounded control values (a handful of class statistics, class
and task lists).

Subpackages:

* ``functions`` - column expressions: tokens, lines, count-line validation, ratios.
* ``sources``   - table readers, corpus construction, stored model files, exports.
* ``operators`` - counting, model fitting, scoring, evaluation and analysis.
* ``plans``     - end-to-end jobs that read a folder of tables and write results.
* ``streaming`` - Structured Streaming versions of ingestion, counting and scoring.
"""

__version__ = "0.1.0"
