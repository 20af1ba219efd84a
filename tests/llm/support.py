"""Sample texts and DataFrame helpers for the text operator tests. All text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fi": "kä ku mi so ly pu vö jy ki tu".split(),
}
# Names that operators use for their own intermediate and result columns.
_CONFLICTING_COLUMNS = (
    "content_hash listed_id listed_hash row key count score kept root fingerprint spans start end length piece "
    "offset sequence_id toxic family model item_id document host path rule verdict point payload turns original"
).split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate random words of one to three syllables, weighted toward shorter words."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 3], [5, 3, 2], k=n_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=length)) for length in lengths
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "One"),
    (904, "Éa ÉA\x0b😀\N{NO-BREAK SPACE}b\x00\x1cc\r\n\r\n"),
    (905, generate_text(905)),
    (905, generate_text(905)),
    (905, generate_text(906)),
    (None, generate_text(907)),
    (None, None),
    (2**63 - 1, generate_text(908, 70_000)),
    (-(2**63), "x" * 1_200_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("theirs")
            for name in [*_CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string, lang string", rows)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
