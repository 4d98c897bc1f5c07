"""Small test corpora. All texts are synthetic."""

import hashlib
from random import Random

import pyarrow as pa

from muster.workspace import create_small_dataframe
from tests.support import write_part

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!! ́",
    "ÉTÉ été Été  wide\x1cspace\x85 nul\x00byte",
    "😀 日本語のテキスト。 עברית 𝒜𝒷𝒸",
    "same line\nsame line\n\n\nsame line \nsame line",
    "it's <|endoftext|> they'll  \n\n  we've'd",
    "a" * 200_000,
    " ".join(f"long{i % 7919} text." for i in range(60_000)),
]


def random_text(seed, n_words=120):
    """Generate sentences of random words, so that texts from different seeds have almost no overlap."""
    rng = Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def create_documents_df(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def write_documents(data_dir, texts, languages=None):
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages or [None] * len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    write_part(data_dir, "documents", pa.table(columns))
    return str(data_dir)


def create_edge_case_df(spark, text, *conflicting_columns):
    """Create a DataFrame with a duplicate row, a null ID, ``conflicting_columns`` and other edge-case column names."""
    extra_columns = [*conflicting_columns, "record", "row", "salt", "dotted.name"]
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark, [(doc_id, text, *extra_columns) for doc_id in (1, 1, None)], schema
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
