"""Filter and re-key changelogs on Spark, propagating deletes.

``functions`` contains column expressions and ``operators`` generic DataFrame transformations.
``plans`` combines them into the alarm logic, ``sources`` handles I/O, ``streaming`` updates results
incrementally, and ``jobs`` connects everything to input tables and output directories.
"""

__version__ = "0.2.0"
