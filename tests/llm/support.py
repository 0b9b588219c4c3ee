"""Small corpora. Every text here is made up for the tests, from common words and syllables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from crowdsift.llm.tokenization import Vocabulary

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LANGUAGES = {
    "en": (
        "the of and to in is that for",
        "th er on an ing tion wh sh ly ble ea ou st",
    ),
    "de": (
        "der die und den von zu das mit",
        "sch ung keit ä ö ver ge ch ein pf tz lich ber",
    ),
    "es": ("de la que el en y los se", "ción ñ ado ue os ez mente rr ja ó ci ra bo"),
    "ru": ("и в не на что он как это", "ст но то ов пр ен ра ко ли ть ый щи жд"),
}


def generate_prose(seed: object, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences in which about 30% of the words are stop words of the given language."""
    rng = Random(str(seed))
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])

    def generate_word(position: int) -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stop_words) if rng.random() < 0.3 else rare_word
        return {0: word.capitalize(), 5: f"{word},", 11: f"{word}."}.get(
            position % 12, word
        )

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{tag}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def make_doc(doc_id: int | None, text: str | None, **fields) -> dict:
    n_chars = None if text is None else len(text)
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": n_chars,
    }
    return row | fields


def table(rows: Iterable[Mapping | str | None]) -> pa.Table:
    """Build an Arrow table of documents from rows or plain texts, using a text's index as its ID."""
    docs = [
        row if isinstance(row, Mapping) else make_doc(i, row)
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(docs, SCHEMA)


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each text directly with the ``tokenizers`` library and append the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 67890 !!!",
    "a a a a",
    "x\n\nx\n \n \nx \nx",
    "nul\0byte\0\0 and no-break\u3000spaces\x1c\x85 here ",
    "日本語の文には空白がない。" * 30,
    "😀 café İstanbul ΟΔΟΣ. it's  we'll\n\n\n  <|endoftext|>  end  ",
    "ab" * 700,
    "z" * 1500,
    "#*$%&|<> " * 40,
]
EDGE_CASE_ROWS = [
    *[make_doc(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[make_doc(i, generate_prose(i)) for i in range(12)],
    make_doc(20, generate_prose("very long", 40_000)),
    make_doc(21, generate_prose(0)),
    *[make_doc(22, generate_prose("repeated row"))] * 3,
    make_doc(23, generate_prose("one id")),
    make_doc(23, generate_prose("two texts")),
    make_doc(None, generate_prose("no id")),
    make_doc(None, generate_prose("no id either")),
    make_doc(-(1 << 63), generate_prose("least id"), lang=None),
    make_doc((1 << 63) - 1, generate_prose("greatest id"), source=None, n_chars=None),
    dict.fromkeys(SCHEMA.names),
]
