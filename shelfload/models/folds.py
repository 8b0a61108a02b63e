"""Split products into train and test sets."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

from shelfload.spec import PRODUCT_CODE

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_fold(is_labelled: Column) -> Column:
    """Hold out 20% of labelled products by the last digit of the product code, so the split is stable across loads."""
    held_out = substring(PRODUCT_CODE, -1, 1).isin("0", "1")
    return (
        when(is_labelled & held_out, TEST)
        .when(is_labelled, TRAIN)
        .otherwise(UNLABELLED)
    )
