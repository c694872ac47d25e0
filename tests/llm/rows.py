"""Small document tables, with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, n_words string, kept string"


def sentence_words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice(["ta", "ro", "mi", "né", "Lu", "so"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def documents(spark):
    """Copies, near copies, shared passages, nulls, empty and very long texts, repeated rows,
    and extra columns named like results."""
    base, passage = sentence_words(1, 200), sentence_words(2, 70)
    near = [*base[:90], "changed", *base[91:]]
    other, last = sentence_words(3, 120), sentence_words(4, 90)
    texts = [(1, " ".join(base)), (2, " ".join(base).upper().replace("É", "é")), (3, "\n".join(near)),
             (4, " ".join([*other[:60], *passage, *other[60:]])), (5, " ".join([*last[:30], *passage, *last[30:]])),
             (6, None), (7, ""), (8, " \t\n"), (9, "two words"), (9, "two words"), (10, " ".join(sentence_words(5, 9000))),
             (11, "ab <|endoftext|>'s  x  \n\n y 中文 😀 it's"), (12, "same " * 80), (13, None), (14, " ".join(passage))]
    return spark.createDataFrame([(k, t, "x", None) for k, t in texts], SCHEMA)


def words_of(text):
    """The words of a text with A-Z in lower case."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        low = low.replace(space, " ")
    return [w for w in low.split(" ") if w]
