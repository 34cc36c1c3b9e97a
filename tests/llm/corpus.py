"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa

from halfwave.llm.tables import SCHEMAS
from halfwave.sources.tables import table_path
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "  padded,  and\tspaced .\n\n It's  we'll I'M 12 345.6!? ",
    "ΟΔΟΣ İstanbul Straße ǅ e\u0301 \u0301x a.\u0301",
    "no\u00a0break \u00a0 thin\u2009 \u2003 wide \u3000 next\u0085 \u0085line\u2028 \x1c sep \x00",
    "日本語のテキスト、空白なし。 😀👩\u200d👩\u200d👧 \ufffd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>. <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaa !!!!!!!!! ...... hahahahaha",
    "x" * 5000,
]


def prose(seed, n_words):
    """Generate random text with no repeated word trigrams."""
    rng = random.Random(seed)
    syllables = (
        "".join(rng.choices("abcdefghilmnoprstué", k=3)) for _ in range(2 * n_words)
    )
    return " ".join(
        prefix + suffix[: rng.randrange(4)] for prefix, suffix in zip(*[syllables] * 2)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_edge_case_rows():
    """Build rows with edge-case and long texts, a duplicate row, and null, reused or extreme ids."""
    return [
        *((doc_id, text, None, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (100, prose("long", 60_000), "en", "long"),
        (None, prose("no id", 60)),
        (None, prose("no id either", 60)),
        *[(101, prose("repeated", 60), "en", "odd")] * 2,
        (102, prose("shared id", 60)),
        (102, prose("shared id too", 60)),
        (-(2**63), prose("lowest", 60)),
        (2**63 - 1, prose("highest", 60)),
    ]


def documents(spark, rows, extra_columns=""):
    """Build a three-partition documents DataFrame, with ``extra_columns`` to test name collisions."""
    df = make_df(spark, SCHEMAS["documents"], rows).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns.split())
    )


def with_call_counter(func, accumulator):
    """Wrap ``func`` to count its calls in ``accumulator``, including calls inside Spark tasks."""

    def wrapper(*args):
        accumulator.add(1)
        return func(*args)

    return wrapper


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, sf_dir, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(sf_dir, table)}'"
            )
        return pa.table(connection.sql(sql))
