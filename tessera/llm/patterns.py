"""Regular expressions for words, for built-in SQL functions.

Their character classes name every character instead of ranges: Java looks such a class up in a table,
but tries ranges one after another for every character of the text.
"""

import string

_PUNCTUATION = "".join("\\" + c for c in string.punctuation)

#: A run of characters other than white space and ASCII punctuation.
WORD = rf"[^ \t\n\x0b\f\r{_PUNCTUATION}]+"
#: What stands between words.
NO_WORD = rf"[ \t\n\x0b\f\r{_PUNCTUATION}]+"
#: A word, or a run of ASCII punctuation.
WORD_OR_PUNCTUATION = rf"{WORD}|[{_PUNCTUATION}]+"
