"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

_SYLLABLES = "an ble ed en er ha ing on or re sh st th tion".split()
_SHORT_WORDS = "a and as for in is it of on the to was".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\tWORDS ",
    "no break and em space\x1c\x85 stay inside words",
    "ÉCOLE ΟΔΟΣ İstanbul Straße 東京タワー 👩‍👩‍👧 é",
    "nul\x00byte  and\n\nblank\n\nlines\n",
    "#*$%&|<> 12345 !!!",
]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, num_words):
    """Generate sentences from random pseudo-words and English stop words."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    for _ in range(num_words):
        word = (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        words.append(word + "." * starts_sentence)
    return " ".join(words)


def generate_low_quality_text(seed, num_words):
    """Generate low-quality text: symbol-heavy, all caps, menu-like or a single repeated word, depending on the seed."""
    words = generate_prose(seed, num_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(["Subscribe"] * num_words),
    ][seed % 4]


def make_documents_df(spark, texts, ids=None, partitions=3):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return docs.selectExpr("*", *(f"'own {name}' as `{name}`" for name in names))


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0] or 0, str(row)))
