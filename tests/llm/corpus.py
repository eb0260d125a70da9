"""Small test corpora. All texts, including the malformed and low-quality ones, are synthetic."""

import re
from base64 import b64encode
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Language code -> (syllables for synthetic words, real function words).
LANGUAGES = {
    "en": ("th er ing sh wh ly ed ou", "the of and to is"),
    "de": ("sch ung keit ber ü ß ach ei", "der die und mit für"),
    "fr": ("eau é oi ment aux è que ier", "de la le et dans"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "42 17",
    "?!",
    "a b",
    "a b c",
    "a a a a",
    "a b c a b c",
    "a b c d e",
    "A B C D E",
    "two  spaces   and\n\nbreaks \n x ",
    "one\none\n\n \n \none\r\n#*$%&|<> one",
    "it's we'LL 'd !'s a's. x-y/z",
    "<|endoftext|>",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>.<|endoftext|>'s",
    "ΟΔΟΣ İstanbul ǅ ß ÿ ×÷",
    "é ́ J̌",
    "a  b  　c\u0085 \nd  e​ \x1c f\x00 g",
    "中文，字 한글 😀👍🏽 ٣½²",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!! .....",
]

# Texts that match none of LANGUAGES: other scripts, encoded data and random letters.
OUT_OF_DISTRIBUTION_TEXTS = [
    "Это обычный текст о погоде и природе. " * 10,
    "这是一段关于天气的普通文字。" * 10,
    b64encode(Random(0).randbytes(600)).decode(),
    "".join(Random(0).choices(ascii_lowercase + "    ", k=800)),
]


def prose(random: Random, length: int, language: str = "en") -> str:
    syllables, function_words = map(str.split, LANGUAGES[language])

    def make_word() -> str:
        synthetic_word = "".join(random.choices(syllables, k=random.randint(2, 4)))
        return (
            random.choice(function_words) if random.random() < 0.3 else synthetic_word
        )

    return "".join(
        make_word() + random.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(length)
    ).strip()


def junk(random: Random, length: int) -> str:
    words = prose(random, length).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:3] * length),
    ]
    return random.choice(variants)


def mutate_text(random: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in random.sample(range(len(words)), num_edits):
        words[index] = f"edit{random.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a very long word, a duplicate and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(Random(0), 200_000), "ab" * 20_000]))
    return [*rows, rows[9], (None, "a text without an id")]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus some used internally by joins and expressions, to test for name collisions."""
    common_names = [
        "_key_hash",
        "_salt",
        "size",
        "count",
        "id",
        "document",
        "odd.`name",
    ]
    return docs.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in dict.fromkeys([*column_names, *common_names])
        ],
    )
