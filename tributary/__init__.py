"""tributary: web-log, reporting, join, recommendation and matrix jobs on Spark DataFrames.

Every job is a plain function from DataFrames (or paths) to DataFrames. Work is
expressed with the DataFrame / SQL API so that Catalyst prunes columns, pushes
filters into scans and chooses join strategies; Python runs inside tasks only
where no built-in expression fits.
"""

__version__ = "0.1.0"
