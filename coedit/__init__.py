"""Co-activity similarity on Spark.

Finds related items from the people who act on them.  Starting from a
wiki's edit history and article dump, the jobs in this package

* read the raw records and keep one row per revision and per page,
* find each article's coordinates in its markup,
* number pages and contributors densely by how often they occur,
* weight every page-contributor cell with a damped TF-IDF,
* rank, for every page, the pages edited by the most similar people,
  overall and among pages at least some distance away,
* quantise and pack the rankings into compact, positional exports, and
* index titles for autocomplete.

Subpackages:

``functions``  column expressions (keys, coordinates, codes, tokens)
``sources``    readers and writers (records, JSON lines, Arrow streams, XML)
``operators``  DataFrame-to-DataFrame building blocks
``plans``      named jobs over a folder of input tables
``streaming``  incremental counts over a stream of history records
"""

__version__ = "0.1.0"
