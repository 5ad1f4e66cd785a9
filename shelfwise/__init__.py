"""shelfwise: a Spark-native engine for building and maintaining shop product catalogs.

Landed shop API responses (one JSON body per row) go in; a normalised catalog of categories,
products, offers, images and tags, plus tables of what to fetch next, come out. Every job is a
DataFrame plan, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
