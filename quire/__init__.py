"""quire: Spark jobs for a book distributor's daily order, movement and stock feeds.

The package turns landed feed files into accounting upload sheets, stock
extracts and inventory reports.  Every step is a DataFrame transformation, so
one day or a year of batches run through the same plan.
"""

__version__ = "0.1.0"
