"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.tables import SCHEMAS
from tests.helpers import get_physical_plan, table

SYLLABLES = ["ka", "lo", "mi", "ner", "su", "tal", "vé", "ron", "pi", "du"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two\twords",
    "é😀 ß x\x00y É",
    "a\n\na\n \na\r\n",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, words: int) -> str:
    """Generate text from synthetic words mixed with real stop words."""

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(random_word() for _ in range(words)) + "."


def junk(rng: random.Random, words: int) -> str:
    tokens = words_of(prose(rng, words))
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            " | ".join(tokens) + " |",
            "$$$ ".join(tokens) + "###",
        ]
    )


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_docs(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``doc_id, text`` tuples with an optional ``source``."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, SCHEMAS["documents"], records).repartition(3)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in names})


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))


def write_corpus(spark: SparkSession, output_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        table(spark, SCHEMAS[name], rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
