"""Small test corpora. All documents, insults and low-quality samples are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key part origin cell size draw digest place slot shard address language ids score label kept n_tokens "
    "positions position signatures fingerprint decoded stitched found"
).split()

FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ba ne ri so tu ka mel dor fin ges hal jo".split()
INSULTS = ["grubworm", "oaf", "snivelpot", "mudwit"]

# Texts built from the characters on which tokenizers are most likely to disagree.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*"ab Z'\n\t19.!é 　\x1c\x00世🎬࢏▁", "  ", "'ll", "'s", "the", "<|endoftext|>"]
    ),
    max_size=40,
).map("".join)

thorough_settings = settings(max_examples=300)


def make_prose(seed, length: int, lang: str = "en") -> str:
    rng = Random(seed)

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(
            [""] * 12 + [".", ","]
        )

    return " ".join(random_word() for _ in range(length))


def add_insults(text: str, seed, count: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for _ in range(count):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_low_quality_text(seed: int, length: int) -> str:
    """Return symbol-heavy text, all-caps text or a keyword list, depending on the seed."""
    words = make_prose(seed, length).split()
    return [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
    ][seed % 3]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, make_prose(1, 120), "en", "web"),
    (1, make_prose(1, 120), "en", "web"),
    (1, make_prose(2, 90), "en", "web"),
    (None, make_prose(3, 70), "en", "books"),
    (None, None, None, None),
    (2, None, "en", "web"),
    (3, "", "en", ""),
    (4, " \n\t ", None, "web"),
    (5, "Überraschung 世界 🎬 it's\x00 <|endoftext|>  \n", "de", None),
    (-(2**63), make_prose(4, 30_000), "en", "books"),
    (2**63 - 1, "x" * 70_000, "en", "Web"),
    (6, "one", "xx", "web"),
]


def documents(spark, texts):
    """Return a DataFrame of English documents from a single source, with IDs starting at 0."""
    return frame(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        "map('a', 1) AS `odd.map`",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
    )


def preserves_input_columns(result_df, *added_columns: str) -> bool:
    """Check that each column from ``add_conflicting_columns`` appears once, unchanged unless in ``added_columns``."""
    input_columns = [
        "doc_id",
        "text",
        "lang",
        "source",
        "odd.map",
        *CONFLICTING_COLUMNS,
    ]
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in added_columns
    ]
    values_unchanged = {
        tuple(row) for row in result_df.select(*passthrough_columns).collect()
    } == {("mine",) * len(passthrough_columns)}
    return (
        sorted(result_df.columns) == sorted({*input_columns, *added_columns})
        and values_unchanged
    )


def write_corpus(folder: Path, rows, labels=()) -> str:
    """Write documents and ``(doc_id, quality, toxic)`` labels as Parquet tables in ``folder``."""
    string_fields = [(name, pa.string()) for name in ("text", "lang", "source")]
    tables = {
        "documents": (rows, pa.schema([("doc_id", pa.int64()), *string_fields])),
        "labels": (
            labels,
            pa.schema(
                [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
            ),
        ),
    }
    for name, (table_rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
