"""Small test corpora. All texts, insults and addresses are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Names that collide with the operators' intermediate or output columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "document",
    "key",
    "lines",
    "spans",
    "size",
    "c0",
    "a.b",
    "odd `name`",
)


def random_text(
    seed, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.choice((2, 3, 3, 5, 6, 8))))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = random_text(f"{seed}/{index}", 1) + "x"
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return rows with null ids and texts, blank, multibyte and very long texts, a duplicate row and an id collision."""
    duplicate_row = (9005, random_text("twice", 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "Ünï\u00a0cödé İß ΟΔΟΣ e\u0301 漢字かな 🙂\x00 \u2028 \x1f\u0085end"),
        (9004, random_text("long", long_text_words)),
        duplicate_row,
        duplicate_row,
        (9006, random_text("first", 60)),
        (9006, random_text("second", 60)),
        (None, random_text("no id", 60)),
        (None, None),
        (-(2**63), "x"),
    ]


def documents(spark, rows, partitions: int = 3):
    """Create a repartitioned DataFrame from `(doc_id, text)` rows."""
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs):
    """Add each column in `CONFLICTING_COLUMNS`, with the column name as its value."""
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def preserves_conflicting_columns(rows) -> bool:
    """Return whether every collected row still has the values added by `with_conflicting_columns`."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
