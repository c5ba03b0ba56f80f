"""Small synthetic corpora for the tests."""

from random import Random

from tallyworks.llm.corpus import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ché ña kö".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row copy digest node bucket shard slot size score kept group anchor count offset "
    "words held_out label metadata value found n_words times weight position"
).split()


def generate_text(seed, num_words):
    """Generate lines of random words in which repeated 5-grams are unlikely."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def replace_every_nth_word(text, n, replacement="changed"):
    """Replace every ``n``-th word in the text with ``replacement``."""
    return " ".join(
        replacement if i % n == 0 else word for i, word in enumerate(text.split(), 1)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Return rows with nulls in every column, empty and long texts, and duplicate IDs and rows."""
    return [
        make_document(1, generate_text(1, 80)),
        make_document(1, generate_text(1, 80)),
        make_document(2, generate_text(2, 60), None, None),
        make_document(2, generate_text(3, 70)),
        make_document(None, generate_text(4, 90)),
        make_document(None, generate_text(1, 80)),
        (None, None, None, None, None),
        make_document(3, None),
        make_document(4, ""),
        make_document(5, " \t\r\n\x0b\x0c"),
        make_document(-6, "😀 ß İ   \x00 漢字"),
        make_document(2**62, generate_text(5, 250_000), "de", "books"),
        make_document(7, "x" * 30_000),
    ]
