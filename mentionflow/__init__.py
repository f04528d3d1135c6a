"""mentionflow: find, extract and classify term mentions in large text collections on Spark.

The default configuration screens clinical notes for electronic nicotine delivery
system (ENDS) mentions: a cheap key-term filter, a regular-expression rule filter,
sentence-context extraction around every matching sentence, and scoring of each
context by a usage classifier.  Every step is a ``DataFrame -> DataFrame`` function,
so the same operators run on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
