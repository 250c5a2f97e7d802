from pyspark.sql import functions as F

from tessera.llm.patterns import NO_WORD, WORD, WORD_OR_PUNCTUATION


def test_classes_hold_the_same_characters_as_ranges(spark):
    # Made-up texts: every character up to the kana, between two letters and next to other marks.
    texts = spark.createDataFrame([(f"a{chr(i)}b {chr(1 + i % 127)}{chr(1 + i % 126)}",) for i in range(1, 0x3100)], "text string")
    space, marks = r"\s", r"!-/:-@\[-`{-~"
    for new, old in [(WORD, f"[^{space}{marks}]+"), (NO_WORD, f"[{space}{marks}]+"), (WORD_OR_PUNCTUATION, f"[^{space}{marks}]+|[{marks}]+")]:
        found = texts.select(*(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(name) for name, p in (("new", new), ("old", old))))
        assert found.where("new != old").count() == 0
