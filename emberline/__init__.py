"""emberline: ready-made Spark analyses of text corpora, auction bids, sales
records, emergency service calls and live line feeds.

Every analysis is a DataFrame-to-DataFrame function built from Spark's
built-in operators, so Catalyst plans it and it runs on any cluster size.
"""

__version__ = "0.1.0"
