"""Fingerprint documents with a Merkle tree over sections, paragraphs and clauses.

A text is cut behind its line ends into paragraphs, and those behind punctuation into clauses.
About every fourth paragraph closes a section. Which ones do depends on their digests, so section
borders move with the text and an edit leaves the other sections alone. Each level's digest covers
what is below it: equal texts have equal roots, and differing branches lead to the edits.

A fingerprint is text, ``root|section;section``, with ``digest=paragraph,paragraph`` for a section
and ``digest:clause.clause`` for a paragraph. It grows with the document. All functions here build
expressions of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_END = r"(?<=\n)"
CLAUSE_END = r"(?<=[.!?;:,]\x20)"


def _digest(value: Column) -> Column:
    return F.left(F.sha2(value, 256), F.lit(16))


def _paragraph(text: Column) -> Column:
    """``digest:clause.clause`` and the mark that follows: a section's end or another paragraph."""
    clauses = F.transform(F.split(text, CLAUSE_END), lambda c: F.right(F.concat(F.lit("0000000"), F.hex(F.xxhash64(c))), F.lit(8)))
    digest = _digest(text)
    return F.concat(digest, F.lit(":"), F.array_join(clauses, "."), F.when(digest < "4", ";").otherwise(","))


def merkle_fingerprint(text: Column) -> Column:
    """Fingerprint of a text of any length; NULL counts as the empty text."""
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), _paragraph)
    sections = F.split(F.array_join(paragraphs, ""), ";")
    body = F.array_join(F.transform(sections, lambda s: F.concat(_digest(s), F.lit("="), s)), ";")
    return F.concat(F.sha2(body, 256), F.lit("|"), body)


def root(fingerprint: Column) -> Column:
    """The digest of the whole tree."""
    return F.left(fingerprint, F.lit(64))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal roots, else the share of clauses that both trees have (Dice), from 0 to 1."""
    a, b = (F.array_distinct(F.regexp_extract_all(f, F.lit("[:.]([0-9A-F]{8})"), F.lit(1))) for f in (one, other))
    return F.when(root(one) == root(other), 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Positions (from 0) of the paragraphs in ``new`` that ``old`` lacks, by their digests."""
    before, after = (F.regexp_extract_all(f, F.lit("([0-9a-f]{16}):"), F.lit(1)) for f in (old, new))
    places = F.transform(after, lambda p, k: F.when(~F.array_contains(before, p), k))
    return F.filter(places, lambda k: k.isNotNull())
