"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsflow.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparison import collect_rows
from tests.samples import make_df

Document = tuple[int | None, str | None]

# Low enough that small tables exercise the code paths intended for large ones.
LOW_BROADCAST_LIMIT = {
    BROADCAST_LIMIT_SETTING: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "ordinal",
    "text_key",
    "kept",
    "group",
    "words",
    "position",
    "score",
    "fingerprint",
    "a.b`c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    " One  two\tthree ",
    "no break space\u0085next\x1cfile​zero",
    "ÉCOLE école école İstanbul ΟΔΟΣ Straße ǅ ﬁ ①",
    "日本語のテキスト 한국어 🙂🙂 \U0010ffff �",
    "\x00nul\x00 \x7f",
    "it's we'LL don't 1234 3.14 ?!... a-b_c",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41>",
    "▁ ▁▁word▁ " + " " * 40 + "x" + " " * 17,
    "a" * 3000,
    "ab " * 500,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(number: int) -> str:
    """Map a number to a unique pronounceable word."""
    syllables = ["ba", "ke", "di", "mo", "su", "ra", "ne", "ti", "lo", "fu"]
    return "".join(syllables[int(digit)] for digit in str(number))


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that conflict with internal column names."""
    df = make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id bigint, text string",
    )
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``, for order-independent row comparison."""
    return Counter(tuple(row[column] for column in columns) for row in collect_rows(df))
