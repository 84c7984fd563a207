"""Small synthetic corpora of nonsense words for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "words",
    "runs",
    "spans",
    "pivot",
    "lane",
    "page",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's  they'll\n\n  WE'RE 12345 a1b2",
    "café cafe\u0301 \u0301x İstanbul ΟΔΟΣ ẞ ǅ J\u030c",
    "no\u00a0break \u00a0 \u2003 wide\u3000 \u0085  next\x1c\x1f \x00 end ",
    "日本語 の 文、 です。 👩\u200d👩\u200d👧 \U0001f600",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> x<|endoftext|>\u0301",
    "x" * 3000 + " " * 200 + "=" * 1500,
]


def words(seed: int, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words. With the default vocabulary, different seeds share no spans."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed: int, count: int, syllables: tuple[int, int] = (1, 4)) -> str:
    """Generate lines of random lowercase words."""
    rng = random.Random(seed)
    syllable_pool = (
        "ba",
        "de",
        "fi",
        "go",
        "ku",
        "la",
        "mé",
        "no",
        "pu",
        "ri",
        "so",
        "ta",
    )
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.randint(*syllables)))
        for _ in range(count)
    ]
    return "\n".join(" ".join(tokens[i : i + 12]) + "." for i in range(0, count, 12))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and extra string columns in up to two partitions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `names` as columns set to the literal "mine"."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *names))
    )


def conflicting_columns_preserved(rows: list) -> bool:
    """Return whether `CONFLICTING_COLUMNS` are unchanged in all collected rows."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
