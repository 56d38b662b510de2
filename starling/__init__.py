"""Review-and-purchase warehouse jobs on Spark DataFrames.

The package turns three raw exports (movie reviews, XML review logs and retail
purchase lines) into staged tables, a star schema with one review fact and five
dimensions, a customer summary and a set of reports.  Every job is a function
from DataFrames (or a table root folder) to a lazy DataFrame, so Catalyst and
adaptive query execution plan the whole chain; I/O happens only at the edges.
"""

__all__ = ["schemas"]
