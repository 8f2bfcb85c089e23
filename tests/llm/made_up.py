"""Synthetic test documents. No address, number or insult in them refers to a real person."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "One  TWO\tthree",
    "Ünïcode ÉCOLE straße ΟΔΟΣ İstanbul ǅ ﬁ e\u0301 \u0301 \u212b",
    "no\u00a0break \u00a0 x\u2003\u2003 y\u3000 z\u0085 \x1c a\x00b",
    "汉字没有空格，句子。かな😀😀 👩‍👩‍👧",
    "don't I'LL 'tis it's'' ?'s x'll've 12345 3.14 ½",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof text|>.",
    "same line\nsame line\n\nsame line\r\n#*$%&|<> | |\n}",
    "la la la la la la",
    "x" * 700 + " " + "ab" * 400 + "!" * 300,
]

_SYLLABLES = "ka lo mi ne ru sa te vo the ing er an é ß".split()


def random_word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def random_sentence(rng, n_words):
    return " ".join(random_word(rng) for _ in range(n_words)).capitalize() + "."


def replace_random_words(rng, text, n_edits):
    """Return `text` with `n_edits` of its words replaced by random ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_word(rng)
    return " ".join(words)


def random_texts(seed, count, fragments, longest=40):
    """Generate `count` texts, each concatenating up to `longest` randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def create_documents_df(spark, texts, partitions=2):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(
        partitions
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row[0])
