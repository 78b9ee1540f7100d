"""Cutting texts where tokenizers always cut them, so that each part is encoded once.

Most words that are new to a process are known ones beside other punctuation. Tokenizers
that keep letters and digits apart from punctuation never join the two.
"""

from __future__ import annotations

import re

# Letters that no normalisation joins to a neighbour or takes apart, and ASCII punctuation but
# the apostrophe, which tokenizers keep with the end of "it's". Texts are cut between the two
# and at white space; all other characters stay with their neighbours.
_LETTERS = "A-Za-z0-9À-ÖØ-öø-ÿ"
_PUNCTUATION = r"!-&(-/:-@\[-`{-~"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ALIKE = f"(?:[{_LETTERS}]++|[{_PUNCTUATION}]++)"
_OTHERS = f"[^{_LETTERS}{_PUNCTUATION}{_SPACE}]++"
_PART = f"(?:{_ALIKE}(?:{_OTHERS}{_ALIKE}?)*+|(?:{_OTHERS}{_ALIKE}?)++)"

# The parts of a text without its white space.
visible_parts = re.compile(_PART).findall
# All of a text: parts with the space before them, and other white space.
spaced_parts = re.compile(f" ?{_PART}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall
