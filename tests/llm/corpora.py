"""Small test corpora. All texts, addresses and credentials in this directory are synthetic."""

import random
from itertools import product

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORDS = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "ré", "su", "tö", "ne", "pa"], repeat=3)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc_number doc_check may_match _word _bits _salt words start end rank digest fingerprint leader score "
    "removed n_tokens leaf epoch domain draw count position host verdict tokens toxic odd.name"
).split()


def random_text(seed, num_words, vocabulary=WORDS):
    """Return a string of `num_words` random words from `vocabulary`."""
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, Unicode and very long texts, null and reused IDs, and a duplicate row."""
    duplicate_row = (first_id + 4, random_text("repeated", 80))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\v\f"),
        (None, random_text("no id", 30)),
        (first_id + 3, random_text("one", 30)),
        (first_id + 3, random_text("other", 30)),
        duplicate_row,
        duplicate_row,
        (-first_id, "ÉCOLE İ K ΑΣ.Β \N{GRINNING FACE}\0 Straße\N{NO-BREAK SPACE}x"),
        (
            first_id + 5,
            "\n".join(random_text(f"line {line}", 12) for line in range(2500)),
        ),
    ]


def with_conflicting_columns(df):
    """Repartition `df` and add columns whose names collide with the operators' internal columns."""
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from tuples starting with `doc_id` and `text`."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table in `data_dir` as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_query(data_dir, query):
    """Run a DuckDB query against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.execute(query).fetchall()


def positions_to_spans(positions):
    """Merge consecutive positions into half-open `(start, end)` spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
