"""Synthetic texts and tables for tests."""

import random

from pixelframe.llm.tables import SCHEMAS
from pixelframe.sources.tables import literal_table

SYLLABLES = {
    "aa": "ka ke ki ko ku ta te ti to tu na ne ni no nu ra re ri ro ru".split(),
    "bb": "schl wer ung ach ein ö ß ver ge be st lich keit heit pf zu".split(),
    "cc": "да не по ст ов ен ра ли ко ть ни ый".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "key node salt doc variant result stretches language failure_bits count host".split()


def words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def make_text(seed, count, lang="aa"):
    return " ".join(words(seed, count, lang))


def replace_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def make_documents(spark, texts, lang="aa"):
    """Build a documents DataFrame from strings or ``(id, text[, language])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    records = [
        (doc_id, text, [*rest, lang][0], "test", text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return literal_table(spark, records, SCHEMAS["documents"])


def with_clashing_columns(table):
    return table.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


# Null, empty, blank, multibyte and very long texts; duplicate rows; null, negative and huge ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "One"),
    (5, "123 456 --"),
    (6, "İß 𝒳😀\u00a0é\u2028中文 a\x00b\x1fc\u0085"),
    (7, make_text(7, 60)),
    (7, make_text(7, 60)),
    (None, make_text(8, 60)),
    (None, None),
    (-(2**62), make_text(9, 30) + "\r\n\n" + make_text(10, 70) + "\n"),
    (2**62, "\n".join(make_text(100 + line, 400) for line in range(200))),
]
