"""Helpers for building small test corpora. All texts are synthetic."""

import random
from contextlib import contextmanager

import pyarrow as pa

from larder.llm.tables import BROADCAST_THRESHOLD_KEY

SYLLABLES = {
    "aa": "ka lo mi ru ten sha po vel dri an",
    "bb": "zug ber ich öff sch ung heit wä tz ein",
    "cc": "чи на ло вер ск ой да ми тр ус",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345 !!",
    "Ünï  CÖDE ẞ İ Σ 😀 漢字 é   \u0085 end\n\n",
    "nul\x00 unit\x1f sep",
    "y" * 5000,
]
# Column names the operators use internally, added to inputs as unrelated columns to catch name collisions.
CONFLICTING_COLUMN_NAMES = "words size tokens start hash count digest bucket document base host rule listed spans row text_key".split()


def generate_words(seed, n_words, language="aa"):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(f"{seed}{language}")
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed, n_words, language="aa"):
    return " ".join(generate_words(seed, n_words, language))


def table(spark, rows, **schema):
    """Create a three-partition DataFrame with the given columns plus ``CONFLICTING_COLUMN_NAMES``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_documents_df(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples. Use ``sort_rows`` to put expected rows in the same order."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


@contextmanager
def without_broadcasts(spark):
    """Disable broadcast joins so that every join runs as it would on large data."""
    config_keys = (BROADCAST_THRESHOLD_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
