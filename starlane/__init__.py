"""starlane: turn wide, all-string file feeds into a queryable star schema on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``), streaming loaders
(``streaming``) and declarative plans that compose them into a civil-aviation
flight warehouse (``plans``).  Everything is lazy: nothing is collected to the
Spark driver, and the session is always supplied by the caller.
"""

__version__ = "0.1.0"
