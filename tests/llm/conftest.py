"""Shared document fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.made_up import COLLIDING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for ``(doc_id, text[, lang])`` rows that adds columns to expose name collisions."""

    def build_documents(rows) -> DataFrame:
        df = frame(
            "doc_id long, text string, lang string", *((*row, "en")[:3] for row in rows)
        )
        return df.repartition(3).select(
            "*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
        )

    return build_documents


@pytest.fixture(scope="session")
def samples(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(spark, samples) -> list[tuple[int, str]]:
    return [
        (row.doc_id, row.text)
        for row in spark.read.parquet(f"{samples}/documents.parquet").collect()
    ]
