"""Entry points that run each job and report on a directory of exported shop data.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame; see
:class:`clickrank.sources.shop.ShopData` for the directory layout. Plans that write output use
isolated scratch paths and namespaces and return the data they read back, so they are safe to run
alongside production tables. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use as reference results.
"""

AREAS = (
    "recommendations",
    "streams",
    "topics",
    "warehouse",
    "history",
    "rankings",
    "audience",
    "affinity",
    "learning",
)
