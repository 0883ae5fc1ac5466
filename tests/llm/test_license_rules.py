"""Every spelling that a licence rule accepts must get past the keyword filter."""

from __future__ import annotations

import re
from itertools import product

from touchpay.llm.license_rules import RULES
from touchpay.llm.licenses import TELLING, scan_licenses

PIECE = re.compile(r"\(\?:|\\d|\[\w+\]|.")


def spellings(regex):
    """All texts that an expression of groups, classes, ``|`` and ``?`` matches; 1 for a digit."""
    pieces = PIECE.findall(regex)

    def choice():
        found = sequence()
        while pieces and pieces[0] == "|":
            pieces.pop(0)
            found = found + sequence()
        return found

    def sequence():
        found = [""]
        while pieces and pieces[0] not in ("|", ")"):
            piece = pieces.pop(0)
            if piece == "(?:":
                one = choice()
                pieces.pop(0)
            else:
                one = ["1"] if piece == r"\d" else list(piece.strip("[]"))
            if pieces and pieces[0] == "?":
                pieces.pop(0)
                one = [*one, ""]
            found = [a + b for a, b in product(found, one)]
        return found

    return choice()


def test_every_match_has_a_keyword():
    missed = []
    for line in RULES.strip().splitlines():
        _, _, keywords, regex = line.split("|", 3)
        for text in spellings(regex):
            assert re.fullmatch(regex, text)
            # a text's words never hold a comma
            if "," not in text and (not set(keywords.split(",")) & set(text.split()) or not any(t in f" {text} " for t in TELLING)):
                missed.append((regex, text))
    assert not missed


def test_joined_spellings_are_found(spark):
    texts = {"released under GPL3": "gpl-3.0", "see LGPL3": "lgpl-3.0", "Open RAIL": "openrail", "Attribution-NonCommercial-No Derivatives": "cc-by-nc-nd"}
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())
