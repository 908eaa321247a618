"""Small test corpora. All text, including insults and their obfuscations, is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, data_dir, make_df

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    _found _found_ row doc_no doc_tag line size first group digest copies kept spans start payload
    score SHARD tie n_words n_hit hit_spans item_ids token_ids decoded lang_pred n_removed toxic a.b
""".split()

_SYLLABLES = ["ka", "lo", "mi", "ren", "su", "tha", "vo", "wen", "dré", "zü"]


def generate_text(seed, n_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows that cover edge cases in IDs and text.

    Includes null and duplicate IDs, duplicate rows, and null, empty, whitespace-only, unusual
    Unicode and very long text.
    """
    duplicate_text = generate_text("twice", 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "İΣ ǅ 漢字 🙂🙂 é a b \x00\x1c\x85 <|endoftext|>x It's 3.14..."),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text("one text", 90)),
        (9006, generate_text("another text", 90)),
        (None, generate_text("no id", 90)),
        (None, None),
        (-7, generate_text("long", 30_000)),
    ]


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return make_df(spark, schema, *rows).repartition(3).withColumns(extra_columns)


def sample(table_name, *columns):
    table = pq.read_table(
        f"{data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_tables(output_dir, **tables):
    """Write each ``name=(schema, rows)`` as a Parquet file, adding the conflicting columns."""
    for name, (schema, rows) in tables.items():
        columns = [field.split()[0] for field in schema.split(", ")]
        extra_ddl = "".join(
            f", `{column}` string"
            for column in CONFLICTING_COLUMNS
            if column not in columns
        )
        table = make_arrow_table(
            schema + extra_ddl, (dict(zip(columns, row)) for row in rows)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
