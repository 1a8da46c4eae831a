"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu ra si to né zü".split()
STOP_WORDS = "the of and to a in is it".split()

# Column names that the operators use for intermediate results.
CONFLICTING_COLUMNS = (
    "match identity document node root bucket tile group unit rank pattern slice before key gram folded "
    "features terms counts probability prediction row outline digest payload original"
).split()


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        random_word() + rng.choices((" ", ", ", ". ", ".\n"), (84, 6, 6, 4))[0]
        for _ in range(words)
    ).strip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÄÖ\u00a0ß İ 日本語 🙂\x00end",
    "\n\nup\r\ndown\n",
    prose(0, 60_000),
]

# The edge-case texts, followed by a duplicate row, one ID with two texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, prose(1))] * 2,
    (21, prose(2)),
    (21, prose(3)),
]
EDGE_CASE_ROWS += [(None, prose(4)), (None, None)]


def table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that every operator must preserve despite name collisions."""
    return spark.createDataFrame(table(rows, schema)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def preserves_extra_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
