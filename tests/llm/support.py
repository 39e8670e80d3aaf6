"""Small test corpora. All texts are synthetic."""

import os
from random import Random

import pyarrow.parquet as pq

from stepwell.sources.tables import table_path
from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Extra input columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Score2",
    "size",
    "salt",
    "label",
    "origin",
    "n_words",
    "row",
    "v",
    "a.b`c",
)

SYLLABLES = {
    "en": "th he an ing er ou ea wh ly st",
    "de": "sch ung ei ch ü ä ver ge keit tz",
    "fr": "eau é è oi ç que ment aux re le",
    "es": "ción ñ ll rr ado os ue í ja co",
}


def generate_prose(rng, num_words, lang="en"):
    """Generate pseudo-words from syllables typical of ``lang``."""
    syllables = SYLLABLES[lang].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_overlapping_texts(
    seed, count=60, vocabulary=("a", "b", "c", "A", "é", "語", "x y")
):
    """Generate texts keyed by ID, with shared spans, a small vocabulary and varied whitespace."""
    rng, sequences = Random(seed), [[]]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(sequences)
            start = rng.choice([0, rng.randint(0, len(source))])
            words += source[start : start + rng.randint(0, 120)]
            words += rng.choices(vocabulary, k=rng.choice([0, 1, 2, 40]))
        sequences.append(words)
    separators = [" "] * 40 + ["\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in sequences
    ]
    texts += [None, " \n", *texts[1:6], "a " * 400, "a " * 70]
    return dict(zip(rng.sample(range(-(2**40), 2**62, 2**33), len(texts)), texts))


def create_corpus_df(spark, texts, partitions=3):
    """Create a DataFrame from a mapping of IDs to texts."""
    return make_df(
        spark, "doc_id BIGINT, text STRING", list(texts.items())
    ).repartition(partitions)


def with_conflicting_columns(docs_df):
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMNS)
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in escaped_names))


def create_null_and_duplicate_id_df(spark, text):
    """Create rows with a null ID, and duplicate IDs with identical, empty or null texts."""
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, ""),
        (2, None),
        (None, text),
        (3, None),
    ]
    return with_conflicting_columns(make_df(spark, "doc_id INT, text STRING", rows))


def collect_by_id(df):
    """Collect a mapping from ``doc_id`` to the remaining columns, asserting that IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_stored_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
