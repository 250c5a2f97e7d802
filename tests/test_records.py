import collections
import json
import random

import pytest
from tessera.sources.json_records import json_objects, read_json_records
from tests import json_brute
from tests.conftest import same_rows


def _lines(spark, files):
    rows = [(f, i + 1, t) for f, ls in files.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, "file string, line_no int, text string")


def _recs(spark, values):
    return spark.createDataFrame([("f", v) for v in values], "file string, value string")


# Field extraction cases: exact key, number text as written, strings decoded, nested
# and differently spelled keys ignored, null dropped.
FIELD_CASES = [
    ('{"Flags": 72, "ID": 1}', "72"),
    ('{"Flags": 1.0, "ID": 2}', "1.0"),
    ('{"ID": 3}', None),
    ('{"ID": 4, "Flags": 5}', "5"),
    ('{"SubFlags": 9, "Flags": 8, "ID": 5}', "8"),
    ('{"City": "Flagstaff", "Flags": 8, "ID": 6}', "8"),
    ('{"Flags": "a:b", "ID": 7}', "a:b"),
    ('{"Flags": null, "ID": 8}', None),
    ('{"Flags": 1e2}', "1e2"),
    ('{"Flags": "72"}', "72"),
    ('{"Flags": " \\u00e9 x "}', " é x "),
    ('{"Flags": true}', "true"),
    ('{"meta": {"Flags": 3}, "Flags": -0.50}', "-0.50"),
    ('{"meta": {"Flags": 3}}', None),
    ('{"flags": 3}', None),
    ('{"Flags": "on}off", "x": "{"}', "on}off"),
    ('{"Flags": 5', None),
]


LENIENT_CASES = [
    ('{"Flags": 72, "ID": 1}', "72"),
    ('{"SubFlags": 9, "Flags": 8}', "8"),
    ('{"Flags": "a:b", "ID": 7}', "a:b"),
    ('{"Flags": null}', None),
    ('Flags: 12, junk', "12"),
    ('{"meta": {"Flags": 3}, "Flags": 4}', "3"),
    ('{"Flags": "x\\"y"}', 'x\\'),
    ('{"ID": 1, "Flags":5}', "5"),
    ('{"flags": 5}', None),
]


def _synthetic_files(seed: int = 3):
    rng = random.Random(seed)

    def rec(i):
        o = {"ID": i, "Flags": rng.choice([1, "a}b", 2.50, None, "x{", 'q"}', "é"]), "note": "é{}" * rng.randint(0, 3)}
        if i % 3 == 0:
            o["meta"] = {"Flags": 9, "deep": {"k": "}"}}
        return o

    files = {}
    for fi in range(12):
        objs = [rec(fi * 100 + j) for j in range(rng.randint(1, 25))]
        mode = fi % 6
        if mode == 0:
            text = "[\n" + ",\n".join(json.dumps(o, indent=2, ensure_ascii=False) for o in objs) + "\n]"
        elif mode == 1:
            text = "\n".join(json.dumps(o) for o in objs)
        elif mode == 2:
            text = "".join(json.dumps(o) for o in objs)
        elif mode == 3:
            text = " , ".join(json.dumps(o) for o in objs[:5]) + "\n" + "\n".join(json.dumps(o, indent=1) for o in objs[5:])
        elif mode == 4:
            text = "[" + ",".join(json.dumps(o) for o in objs) + "]\n\n"
        else:
            text = "\n".join(json.dumps(o, indent=3) for o in objs) + '\n{"ID": 7, "cut": "abc}'
        files[f"f{fi}.json"] = text.split("\n")
    return files


@pytest.mark.parametrize("block_lines", [4096, 5, 2, 1])
def test_records_equal_brute_force_for_any_block_size(spark, block_lines):
    files = _synthetic_files()
    got = read_json_records(_lines(spark, files), block_lines=block_lines).collect()
    assert collections.Counter((r.file, r.value) for r in got) == collections.Counter(json_brute.complete_records(files))


def test_cut_off_object_is_incomplete(spark):
    files = {"a": ['[{"ID": 1, "Flags": 2},', '{"ID": 2,', ' "Flags": "x}']}
    objs = sorted((r.value, r.complete, r.line_no) for r in json_objects(_lines(spark, files)).collect())
    assert objs == [('{"ID": 1, "Flags": 2}', True, 1), ('{"ID": 2,\n "Flags": "x}', False, 2)]


# Lines with one or two braces, where some braces sit inside strings, some are stray
# closers, and objects open and close on one line; the reader's shortcut for simple
# lines must agree with the plain character walk.
BRACE_LINES = {
    "strings": ['{', '  "a": "{",', '  "b": "}"', '}', '{"c": "}{"}', '{', '"d": "x}"}'],
    "stray": ['}', '{"e": 1}', '}', '}', '{', '"f": {"g": 2}', '}', '{"h": 3}'],
    "joined": ['{"i": 1}{', '"j": 2', '}{"k": 3}', ' , {"l": "{}"}', '{', '}'],
    "nested": ['{', '  "m": {', '    "n": 1', '  },', '  "o": {}', '}', '[{}, {"p": {"q": {}}}]'],
    "cut": ['{"r": 1}', '{', '"s": "}', '{"t": 2}'],
    "not json": ['# export', '{Flags: 72, ID: 1}', '{"Flags": 5,} }', '{"Flags": 1, "Flags": 2}', '} }', '', '{', '{', '}', '', '} {"u": "\\"}"}'],
}


@pytest.mark.parametrize("block_lines", [65536, 3, 2, 1])
def test_simple_brace_lines_equal_brute_force(spark, block_lines):
    got = json_objects(_lines(spark, BRACE_LINES), block_lines=block_lines).collect()
    want = collections.Counter(
        (name, text) for name, lines in BRACE_LINES.items() for text, _ in json_brute.objects("\n".join(lines))
    )
    assert collections.Counter((r.file, r.value) for r in got) == want
    assert collections.Counter((r.file, r.value) for r in got if r.complete) == collections.Counter(
        json_brute.complete_records(BRACE_LINES))
