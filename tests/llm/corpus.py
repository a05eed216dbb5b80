"""Small test corpora. All texts, URLs and pages are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.tables import SCHEMAS
from tests.helpers import read_table_rows

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "END end End",
    "no\u00a0break\u2003em\x1cfile\x85next\x00null",
    "Ünï İstanbul ǅ ß 語 😀😀 e\u0301",
    "it's  we're\n\n 'll'x <|endoftext|> a<|endoftext|><|endoftext|>",
    "#*$%&|<> a\nb\n\nb\nb\r\n \n \nb",
    "z" * 70_000,
    "la " * 3_000,
]
# Column names that collide with the operators' internal columns or need special handling.
COLLIDING_COLUMNS = [
    "row_key",
    "_row_key",
    "key",
    "range",
    "place",
    "given",
    "payload",
    "suffix",
    "words",
    "_0",
    "a.b c",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate seeded random text with 12 words per line."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocab_size)}" + (" " if n % 12 < 11 else "\n")
        for n in range(n_words)
    ).strip()


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    """Replace the words at ``positions`` with numbered placeholders and rejoin the text with single spaces."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def awkward_corpus() -> dict[str, list[dict]]:
    """Build tables with edge-case texts, a long document, exact and near duplicates, a shared passage and a benchmark leak."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    item = generate_text(3, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.upper(),
        replace_words(base, [50, 150]),
        f"{generate_text(4, 30_000)} {passage}",
        f"{generate_text(5, 90)}\n{passage}\n{generate_text(6, 90)}",
        f"{generate_text(7, 90)} {item} {generate_text(8, 90)}",
        *(generate_text(seed, 40) for seed in range(10, 30)),
    ]
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "HTTP://WWW.Example.COM/en/A?b=/c#d",
        "x://example.com/en/",
        "x://acom/",
    ]
    urls += [
        "x://a.com",
        "x://a.net?/es/",
        "x://É.net/fr/\n1",
        "x://a.net:80/es/",
        "x://a.org/" + "9/" * 20_000,
    ]
    pages = [None, "", "<", "<p>Plain", "<article><p>A &amp; B</p></article>"]
    return {
        "documents": [
            {"doc_id": i - 3, "text": text, "source": None if i % 5 == 0 else "site"}
            for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": i, "url": url, "html": pages[i % 5]}
            for i, url in enumerate(urls)
        ],
        "benchmark": [
            {"item_id": 1, "text": item},
            {"item_id": 1, "text": item},
            {"item_id": 2},
            {"text": "one"},
        ],
        "labels": [{"doc_id": i, "toxic": [0, 1, None][i % 3]} for i in range(30)],
    }


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return document rows with null IDs, a duplicate row, a duplicate ID and duplicate texts."""
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    return [
        (None, text),
        (None, None),
        (1, text),
        (1, text),
        (2, text),
        (2, other_text),
        (3, None),
        (4, ""),
    ]


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns and ``output_columns``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *output_columns]),
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables and a ``folds`` view that holds out one of seven document folds."""
    doc_ids = [row["doc_id"] for row in read_table_rows(data_dir, "documents")]
    with duckdb.connect() as connection:
        connection.register(
            "folds",
            pa.table(
                {
                    "doc_id": doc_ids,
                    "held_out": [is_held_out(doc_id, 7) for doc_id in doc_ids],
                }
            ),
        )
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]
