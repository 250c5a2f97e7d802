"""Licence notices as they stand in files: wrapped, commented, cut, and next to ordinary text."""

import pytest

from tessera.llm.licenses import find_licenses, ordinary_grams

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


@pytest.fixture(scope="module")
def plain():
    pairs = [(a, b) for a in ("cat", "dog", "bird", "fox") for b in ("hill", "river", "wall", "road", "lake")]
    return [(k, f"The {a} went over the {b} in the morning.\nNobody saw why the {b} had {a}s.\nIt is free to use a copy of the {b}.") for k, (a, b) in enumerate(pairs)]


def test_wrapped_notices_are_one_paragraph(spark, plain):
    noted = [(100, f"Some text.\n\n{MIT}\n\nMore text."), (101, f"{BSD}\nint main;"), (102, f"First line.\nSecond line.\n{GPL}\nThe end."), (102, GPL)]
    got = sorted((r.doc_id, r.line_no, r.n_lines, r.family) for r in find_licenses(spark.createDataFrame(plain + noted, "doc_id bigint, text string")).collect())
    assert got == [(100, 2, 5, "mit"), (101, 0, 2, "bsd"), (102, 0, 4, "gpl"), (102, 2, 4, "gpl")]


def test_a_notice_in_a_very_long_text_and_odd_columns(spark, plain):
    long = "\n".join(text for _, text in plain * 300)
    rows = [(k, text, 0) for k, text in plain] + [(None, long + "\nReleased under the MIT License.", 1), (7, " \n\n", 2)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, `a.row` int").withColumnRenamed("a.row", "probability")).collect()
    assert [(r.doc_id, r.line_no, r.family) for r in got] == [(None, long.count("\n") + 1, "mit")]


def test_every_ordinary_paragraph_counts(spark):
    # Made-up sentences, more than any bounded sample would hold; two in three have words of notices.
    documents = spark.range(12_000).selectExpr("id AS doc_id", "concat(if(id % 3 = 0, 'Nothing', 'A copy of it'), ' in ', id, '.\nAll rights reserved.') AS text")
    got = {tuple(r.grams): r.n for r in ordinary_grams(documents.union(documents), ["a", "a copy", "copy", "copy of", "in", "warranty"]).collect()}
    assert got == {("in",): 4000, ("a", "a copy", "copy", "copy of", "in"): 8000}
