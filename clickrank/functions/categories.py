"""Column expressions for product categories."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, pmod, trim, when

CATEGORY_COUNT = 5


def category_number(
    product_id: Column | str, num_categories: int = CATEGORY_COUNT
) -> Column:
    """Return the product's zero-based category number in the catalogue."""
    return pmod(product_id, lit(num_categories))


def category_name(
    product_id: Column | str, num_categories: int = CATEGORY_COUNT
) -> Column:
    """Return the category name expected in the product's click events, such as ``cat_3``."""
    return concat(
        lit("cat_"), category_number(product_id, num_categories).cast("string")
    )


def normalize_category(category: Column | str) -> Column:
    """Trim and lowercase a category, returning ``unknown`` if it is null or blank."""
    trimmed = trim(category)
    return when(trimmed != "", lower(trimmed)).otherwise("unknown")
