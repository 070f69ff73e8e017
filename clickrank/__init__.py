"""Product popularity and recommendations from a web shop's clicks and orders, on Apache Spark."""
