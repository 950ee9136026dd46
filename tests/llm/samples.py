"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "  leading and trailing   spaces  ",
    "É é É é no\u00a0break\u2003em \u00a0 \u0085 \u3000 space",
    "nul\x00byte \x00 \x00\x00",
    "漢字かな交じり文 😀👍🏽 🇪🇺",
    "line\nline\r\nline\n\n \n \nline",
    "it's they'll a.b,c!? 1,234.5 <s> </s> <0x41> <|endoftext|> x<|endoftext|>.",
    "x" * 3000,
    "ab " * 700,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


class TextGenerator:
    """Generates sentences from a synthetic vocabulary with Zipf-distributed word frequencies."""

    def __init__(self, seed: int, n_words: int = 3000):
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéø"
        ]
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(n_words)
        ]
        self._weights = [1 / rank for rank in range(1, n_words + 1)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, n_words: int) -> str:
        words = self.words(n_words)
        return "\n".join(
            " ".join(words[start : start + 14]).capitalize() + "."
            for start in range(0, n_words, 14)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            index = self.random.randrange(len(words))
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows for ``texts`` and the edge cases, plus a duplicate row, a duplicate id and null ids."""
    rows = [
        (7 * index - 20, text) for index, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[-1]),
        (None, texts[2]),
        (None, "a text without an id"),
        (None, None),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) rows."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or 0) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def embeddings(spark, rows, n_partitions: int = 3):
    """Create an embeddings DataFrame from (id, vector) rows."""
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>"
    ).repartition(n_partitions)


def with_columns(df, names: str):
    """Add a literal column for each whitespace-separated name, using the name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names.split()))


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
