"""Small test corpora. All texts, languages, addresses and numbers in them are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mastline.sources.tables import from_records

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_salt ambiguous bucket buckets component_id count date failed family findings fingerprint found held_out host "
    "key kept lang_pred lines lot n_hit n_shingles n_tokens n_words node original part payload root row score segment "
    "sha1 start term token_ids toxic value words band cluster decoded distance item prefix_table rank tile total vector"
).split()

SYLLABLES = {
    "north": "sk fj ö tr ll gn hv kk ør".split(),
    "south": "la mi o na re ta ci ón ue".split(),
    "east": "жи ра но ст ко ви ло де".split(),
    "west": "th ing er wh ou ly st ea".split(),
}


def random_words(seed, count, language="west"):
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def random_text(seed, count, language="west"):
    return " ".join(random_words(seed, count, language))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One  TWO",
    "a a a a",
    "\x00 nul\x00byte \x1f",
    "no\u00a0break\u2003em\u2028line\x85next",
    "É é İ ß ǅ 𝔘 😀😀 é́ 漢字かな",
    "line\nline\n \n \nline\r\nline\n",
    "#*$%&|<> <|endoftext|> 12 3.5",
    "x" * 20_000,
    "to and fro " * 5_000,
]


def token_boundary_texts(count):
    """Generate texts dense in word boundaries where splitting could change the tokenization."""
    fragments = [
        *"    \n\n\t\r..,!?;:'aZs7é\u00a0\u2003\u3000\x85\x1c\u0301Σ😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(3)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def make_df(spark, table, rows):
    """Build a DataFrame with the named table's schema from tuples, filling omitted trailing values with null."""
    names = [column.split()[0] for column in SCHEMAS[table].split(",")]
    return from_records(spark, [dict(zip(names, row)) for row in rows], SCHEMAS[table])


def make_documents(spark, rows):
    return make_df(spark, "documents", rows)


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("mine")))


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_id(result, key="doc_id"):
    rows = result.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_tables(spark, folder, **tables):
    for name in SCHEMAS:
        df = make_df(spark, name, tables.get(name, []))
        (df if name == "labels" else with_clashing_columns(df)).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
