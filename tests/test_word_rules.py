"""The word rules in Spark against a plain Python statement of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import PUNCTUATION, STOP_WORDS, raw_tokens, word_list


def python_words(text: str, match: str = "substring") -> list[str]:
    lowered = text.lower()
    stripped = "".join(ch for ch in lowered if ch not in PUNCTUATION)
    tokens = re.sub(r"[ \n]+", " ", stripped).split(" ")
    words = [t for t in tokens if re.fullmatch(r"[a-z]{5,}", t)]
    if match == "substring":
        return [w for w in words if not any(s in w for s in STOP_WORDS)]
    return [w for w in words if w not in STOP_WORDS]


ALPHABET = list("abcdeimnorstuy AEMNOST\n\t\r.,;:!?()[]{}-'0é") + ["may", "spring", "mayor", "Winter", "  "]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=60).map("".join), min_size=1, max_size=50))
def test_word_lists_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", word_list("text").alias("sub"), word_list("text", "exact").alias("exact"),
                     F.size(raw_tokens("text")).alias("n")).collect()
    for text, sub, exact, n in rows:
        assert list(sub) == python_words(text), repr(text)
        assert list(exact) == python_words(text, "exact"), repr(text)
        assert n == len(re.sub(r"[ \n]+", " ", "".join(c for c in text.lower() if c not in PUNCTUATION)).split(" "))
