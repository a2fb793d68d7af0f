"""Small test corpora for the text operators. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "n_words spans item_ids ids n_tokens score kept clean_text host path verdict decoded component_id "
    "document digest size node count row rows line position token rest Sketch a.b"
).split() + ["two words"]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate ids and rows, and unusual characters."""
    return [
        (9001, None, "en", "odd"),
        (9002, "", None, None),
        (9003, " \n\t\r\x0b\x0c ", "en", "odd"),
        (None, generate_text(9004, 40), "en", None),
        (None, None, None, None),
        (9005, generate_text(9005, 60), "en", "odd"),
        (9005, generate_text(9005, 60), "en", "odd"),
        (9006, generate_text(9006, 30), "en", "odd"),
        (9006, generate_text(9007, 30), None, "odd"),
        (
            -(2**63),
            "İstanbul ΟΔΟΣ e\u0301 \U0001f600\x00 a\u00a0b\u2028c \x1c 東京 <|endoftext|> it's",
            "en",
            "odd",
        ),
        (2**63 - 1, "123 !!! 4.5", "en", "odd"),
        (9008, generate_text(9008, 60_000), "en", "odd"),
        (9009, "ab" * 100_000, None, "odd"),
        (9010, "again " * 30_000, None, "odd"),
    ]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Missing trailing values are filled with null."""
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMAS[name], row)) for row in rows], pa.schema(_SCHEMAS[name])
    )


def create_dataframe(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in _SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[tuple]:
    rows = pq.read_table(
        Path(folder, f"{name}.parquet"), columns=list(_SCHEMAS[name])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten: str
) -> None:
    """Assert that each column from `with_conflicting_columns` appears once and only those in `overwritten` changed."""
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten
    )
