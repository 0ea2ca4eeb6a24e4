"""A small test corpus. All text is synthetic, and the edge cases are intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ra tu ne sé öl bri san dor".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "row spans start content anchor fingerprint score copy id_order text_hash fold features digest".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word.title() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    )


def edge_case_rows() -> list[tuple[int, str | None]]:
    """Return documents with unique ids: ordinary texts, exact and near-duplicates, shared passages and edge cases."""
    passage = generate_text(100, 60)
    long_text = generate_text(101, 3000)
    texts = [
        *(generate_text(seed, 20 + 7 * seed) for seed in range(20)),
        *(
            f"{generate_text(seed, 30)}\n{passage} {generate_text(seed + 50, 10)}"
            for seed in range(20, 45)
        ),
        *[generate_text(3, 41)] * 3,
        long_text,
        long_text.replace(".", "!", 1),
        long_text + " fin",
        long_text.upper(),
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One\ttwo  three ",
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "né " * 900,
        "雪の日" * 60 + "é",
        "à" + "雪の日" * 60 + "è",
        "no\xa0break ▁mark 🙂 e\u0301 \x00 ﬁ it's <|endoftext|> 12,5.",
    ]
    ids = random.Random(0).sample(range(-5, 500), len(texts) - 1)
    return list(zip([*ids, 2**40], texts))


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), "doc_id long, text string"
    )
    return df.withColumns({name: F.lit("other") for name in COLLIDING_COLUMN_NAMES})


def duplicate_and_null_id_rows() -> list[tuple[int | None, str | None]]:
    """Return a duplicate row, an id with two different texts, and rows with null ids."""
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    return [
        (1, first),
        (1, first),
        (1, second),
        (None, first),
        (None, None),
        (None, None),
    ]
