"""Plain Python versions of text rules that several tests compare with."""

import re

LOWER = {i: i + 32 for i in range(65, 91)}


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
