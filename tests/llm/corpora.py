"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from smeltery.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "naïve café ÜBER 数据 🙂\n\nsecond\x00line\r\n",
    "a" * 3000,
    "ha " * 700,
    "\n" * 40,
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, spread across three partitions."""
    return create_literal_df(spark, rows, schema).repartition(3)


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    rows_by_id = {
        row["doc_id"]: tuple(row[column] for column in columns) for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sé ta vo"
) -> str:
    """Generate random words of one to four syllables, biased toward shorter words."""
    pool = syllables.split()
    return " ".join(
        "".join(rng.choices(pool, k=rng.choice((1, 1, 2, 2, 3, 4))))
        for _ in range(n_words)
    )


def generate_overlapping_texts(
    seed: int, count: int, chunk_words: int = 60
) -> list[str | None]:
    """Return the edge-case texts, then texts that mix new words with excerpts of earlier texts."""
    rng = random.Random(seed)
    texts = [generate_text(random.Random(seed), 3 * chunk_words)]
    while len(texts) < count:
        chunks = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            excerpt = source[start : start + rng.randint(1, 8 * chunk_words)]
            chunks.append(
                rng.choice((excerpt, generate_text(rng, rng.randint(1, chunk_words))))
            )
        texts.append(
            rng.choice(texts) if rng.random() < 0.1 else rng.choice(" \n").join(chunks)
        )
    return [*EDGE_CASE_TEXTS, *texts]
