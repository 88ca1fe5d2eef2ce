"""Synthetic text generators and shared helpers for the corpus tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gor hin jus pra ste é ün ño".split()
_STOPWORDS = "the of and to in a is that".split()


def word(rng: random.Random) -> str:
    return (
        rng.choice(_STOPWORDS)
        if rng.random() < 0.3
        else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
    )


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences totaling ``num_words`` synthetic words."""
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(5, 14))
        sentences.append(
            " ".join(word(rng) for _ in range(sentence_length)).capitalize() + "."
        )
        num_words -= sentence_length
    return " ".join(sentences)


def perturb_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def collect_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def fetch_sql_rows(sql: str, data_dir: str, *tables: str):
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return sorted(connection.execute(sql).fetchall(), key=repr)


def write_texts(data_dir: str, table: str, texts: list) -> None:
    """Write the texts to a Parquet table with sequential ``doc_id`` values starting at -3."""
    columns = {
        "doc_id": pa.array(range(-3, len(texts) - 3), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), f"{data_dir}/{table}.parquet")
