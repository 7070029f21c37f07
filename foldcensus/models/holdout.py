"""Train/test split shared by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TEST_SPLIT_MODULUS = 5


def assign_split(id_col: str, label_col: str) -> Column:
    """Return ``unlabelled`` for a null label, ``test`` for every fifth ID, otherwise ``train``."""
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(col(id_col) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
