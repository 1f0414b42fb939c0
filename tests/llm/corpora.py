"""Synthetic text generators and small document DataFrames for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ra ten sul vo ni pa kor ela tu sim no va li".split(),
    "bb": "schw ig ung ber zu dach eit pf ge rü äch wur tz ge bor heim".split(),
    "cc": "qué oux eau ient ç ré gn ou jè eur bl aix ée oi fy dré".split(),
}


def words(rng: random.Random, word_count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def prose(rng: random.Random, word_count: int, language: str = "aa") -> str:
    sentences = []
    while word_count > 0:
        sentence_length = min(rng.randint(3, 14), word_count)
        sentences.append(
            " ".join(words(rng, sentence_length, language)).capitalize() + "."
        )
        word_count -= sentence_length
    return " ".join(sentences)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("clutter") for name in column_names})
