"""Small test corpora. All text is synthetic."""

from itertools import accumulate
from random import Random

from pyspark.sql.functions import lit

from dugout.sources.tables import small_table

SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "en": "th er on an re he in ed ing ly".split(),
    "de": "sch ung keit ein ich ver ü ä ge ß".split(),
    "fr": "eau ou ment é è que ai eux tre ç".split(),
}

# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = """address bin chunks component_id copies copy count cut cuts digest draw family fingerprint first fold ids
    kept leads length n_words offset payload piece priority rate recipe row row_no segments size source_no stop symbols
    target text_sha256 toxic word words a.b""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words sampled from a Zipf distribution."""
    vocabulary_rng = Random(lang)
    text_rng = Random(seed)
    vocabulary = [
        "".join(vocabulary_rng.choices(SYLLABLES[lang], k=1 + min(rank // 8, 3)))
        for rank in range(300)
    ]
    words = text_rng.choices(
        vocabulary,
        cum_weights=list(accumulate(1 / rank for rank in range(1, 301))),
        k=num_words,
    )
    separators = text_rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=num_words)
    sentence_starts = [True, *("." in sep for sep in separators)]
    return "".join(
        (word.title() if is_start else word) + sep
        for word, is_start, sep in zip(words, sentence_starts, separators)
    ).strip()


LONG_TEXT = generate_text(0, 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 345 !?"),
    (5, "One"),
    (6, "Ünï cödé İ ΟΔΟΣ é 汉字 🧤\x00\x1f end \x85."),
    (7, LONG_TEXT),
    (8, "x" * 50_000),
    (9, generate_text(9, 60)),
    (9, generate_text(9, 60)),
    (9, generate_text(10, 60)),
    (None, generate_text(11, 60)),
    (None, generate_text(9, 60)),
    (None, None),
    (-(2**63), generate_text(12, 60)),
    (2**63 - 1, generate_text(12, 60)),
]


def documents(spark, rows, schema: str = SCHEMA, add_conflicting_cols: bool = True):
    """Create a two-partition DataFrame, by default with extra columns whose names the operators also use."""
    df = small_table(spark, rows, schema).coalesce(2)
    return (
        df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
        if add_conflicting_cols
        else df
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``tests.support.values``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
