"""Small synthetic corpora for the tests."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
# Names that the operators use for temporary and output columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "kept",
        "copies",
        "size",
        "position",
        "range",
        "rank",
        "tie",
        "found",
    ),
    *(
        "score",
        "rejected",
        "fingerprint",
        "quality",
        "identity",
        "words",
        "Shard",
        "a.b",
    ),
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to produce the same ones."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    """Return `random_words` joined into a single line."""
    return " ".join(random_words(seed, num_words))


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    """Build one document row per text, with ids starting at 0."""
    return [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows with nulls in each column, empty and huge texts, ties, and duplicate ids/rows."""
    duplicate_text = random_text(1, 120)
    cases = [
        (0, None, "web"),
        (1, "", "web"),
        (2, " \t\r\n\x0b\x0c", None),
        (3, "One", "books"),
        (
            4,
            "ΟΔΟΣ İz e\u0301 ß\u00a0 \u3000 日本語。 😀 a\x00b \x1c it's <|endoftext|>",
            "wiki",
        ),
        (5, duplicate_text, "web"),
        (5, duplicate_text, "web"),
        (6, duplicate_text, None),
        (7, duplicate_text.upper(), "books"),
        (8, random_text(2, 80), "wiki"),
        (8, random_text(3, 80), "wiki"),
        (None, duplicate_text, "web"),
        (None, random_text(4, 70), "Web"),
        (None, None, None),
        (-(2**62), "\n".join(random_text(seed, 9) for seed in range(10, 16)), "books"),
        (
            2**63 - 1,
            "\n".join(random_text(seed, 300) for seed in range(100, 200)),
            "books",
        ),
    ]
    return [dict(zip(("doc_id", "text", "source"), case)) for case in cases]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)).coalesce(
        3
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a column with the literal value `mine` for each name in `CLASHING_NAMES`."""
    return docs.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def write_corpus(data_dir: Path, documents: list[dict], labels: list[dict]) -> str:
    """Write the documents and labels tables to `data_dir` and return its path."""
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table from `data_dir` without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan sends any rows through Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "MapInArrow"))
