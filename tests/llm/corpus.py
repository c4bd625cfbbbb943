"""Small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    " It's  THEY'RE 1234 l'été\tdone...\n\n",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301x \u212b ﬁ",
    "猫が好き 😀👍🏽 \u00a0 \u2003 \u0085 \u001c \x00\x7f \ufeff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> </w> x</w>",
    "▁ a▁ b ▁▁c  d   ",
    "trailing ",
    "a" * 3_001,
    "ab" * 20_000,
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words with very few duplicates."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns set to `mine` whose names collide with output or internal columns, or need quoting."""
    conflicting_cols = "_computed _row _place _dropped _draw _piece _host _template count digest a.b".split()
    return df.withColumns(
        dict.fromkeys([*conflicting_cols, *extra_cols], F.lit("mine"))
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def emptied(data_dir: str, output_dir: Path) -> str:
    """Write schema-only copies of the corpus tables to `output_dir` and return its path."""
    for table in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist([], schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
