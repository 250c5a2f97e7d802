"""Plain-Python definitions the JSON tests compare against (one character at a time)."""

import collections
import json


def _string_end(text: str, i: int):
    """Index of the quote closing the string that opens at ``i``, or of the last
    character of the line when it ends first."""
    j, n = i + 1, len(text)
    while j < n and text[j] != "\n":
        if text[j] == "\\":
            j += 2
            continue
        if text[j] == '"':
            return j
        j += 1
    line_end = text.find("\n", i)
    return (n if line_end < 0 else line_end) - 1


def objects(text: str):
    """Top-level objects of a file's text: (text, closed) in order."""
    out, depth, start, i = [], 0, None, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            i = _string_end(text, i)
        elif ch == "{":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "}" and depth > 0:
            depth -= 1
            if depth == 0:
                out.append((text[start:i + 1], True))
                start = None
        i += 1
    if start is not None:
        out.append((text[start:], False))
    return out


def complete_records(files: dict[str, list[str]]):
    return [(f, v) for f, lines in files.items() for v, closed in objects("\n".join(lines)) if closed]


def field_text(value: str, name: str = "Flags"):
    obj = json.loads(value, parse_float=str, parse_int=str, object_pairs_hook=lambda kv: dict(reversed(kv)))
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if v is True:
        return "true"
    if v is False:
        return "false"
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def counts(recs, name: str = "Flags"):
    c = collections.Counter(field_text(v, name) for _, v in recs)
    c.pop(None, None)
    return c
