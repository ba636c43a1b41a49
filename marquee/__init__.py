"""marquee: rental-business analytics on Spark.

Reports over a movie-rental store's tables (stores, staff, patrons, films,
copies, loans and payments) built as lazy DataFrame plans, plus curation,
data-quality, streaming, graph, approximate and learned jobs over the same
tables.
"""

__version__ = "0.1.0"
