"""Helpers for building small synthetic test corpora."""

import random
from itertools import accumulate, product

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ta ri no me su ka lo ve di an or el".split()
_VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(5, len(_VOCABULARY) + 5))
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00byte and no-break line\x85next\x1cfile",
    "Ünïcödé Σίσυφος İstanbul ſ K 漢字かな 🙂🙂 é ٣ Ⅷ",
    "x" * 3000,
]


def words(n_words, seed):
    return random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )


def make_random_text(n_words, seed):
    """Generate random text in sentences of 3 to 12 words, with occasional line breaks."""
    rng = random.Random(seed)
    remaining = words(n_words, seed)
    sentences = []
    while remaining:
        size = rng.randint(3, 12)
        terminator = rng.choice([". "] * 3 + [".\n"])
        sentences.append(" ".join(remaining[:size]).capitalize() + terminator)
        remaining = remaining[size:]
    return "".join(sentences).strip()


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts, ids=None, lang="en", source="web"):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def collect_column_by_doc_id(df, column_name):
    """Collect a column's values into a list ordered by ``doc_id``."""
    return (
        df.select("doc_id", column_name)
        .toArrow()
        .sort_by("doc_id")[column_name]
        .to_pylist()
    )
