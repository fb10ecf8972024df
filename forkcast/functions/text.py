"""Column expressions for text: trimming, title case, comparison keys and tag lists.

All helpers build JVM-side expressions, so they stay inside whole-stage code generation. They run on every listing, so
regular expressions are kept for texts that need them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the ASCII separators 0x1C-0x1F.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space (tabs and line breaks included) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_case(c: Column) -> Column:
    """Title-case: a letter after a non-letter (or at the start) is upper case, the others lower.

    Unlike ``initcap`` this treats digits and apostrophes as boundaries: ``joe's 5th`` -> ``Joe'S 5Th``. In ASCII texts a mark and
    a space make them boundaries for ``initcap`` as well, which is faster than going through the runs of letters.
    """
    marked = F.regexp_replace(c, F.lit("([^A-Za-z ])(?=[A-Za-z])"), F.lit("$1\u0001 "))
    runs = F.regexp_extract_all(F.lower(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    ascii_text = F.replace(F.initcap(marked), F.lit("\u0001 "), F.lit(""))
    return F.when(c.rlike("[^\\x02-\\x7f]"), F.array_join(capped, "")).otherwise(ascii_text)


def clean_text(c: Column) -> Column:
    """Null to '', trimmed, title-cased."""
    return title_case(strip_ws(F.coalesce(c, F.lit(""))))


def clean_locality(c: Column) -> Column:
    """Like ``clean_text`` but null or '' give null, while blank-only text gives ''."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(clean_text(c))


def key_text(c: Column) -> Column:
    """Trimmed, lower-case text used for comparisons."""
    return F.lower(strip_ws(c))


def split_tags(c: Column) -> Column:
    """Comma text to lower-case tags: trim each part, drop empty parts, keep order and repeats; null -> []."""
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), ",")
    return F.filter(F.transform(parts, strip_ws), lambda t: t != F.lit(""))


def synonym_map(synonyms: Mapping[str, str]) -> Column:
    items = []
    for k, v in sorted(synonyms.items()):
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


def canonical_tag(tag: Column, synonyms: Mapping[str, str]) -> Column:
    """Replace a tag that is exactly a synonym by its canonical tag."""
    return F.coalesce(F.try_element_at(synonym_map(synonyms), tag), tag)


def canonicalize_tags(tags: Column, synonyms: Mapping[str, str]) -> Column:
    """Apply ``canonical_tag`` to each element of an array, keeping order and repeats."""
    m = synonym_map(synonyms)
    return F.transform(tags, lambda t: F.coalesce(F.try_element_at(m, t), t))


def decode_tag_text(c: Column) -> Column:
    """Decode tags stored as comma text or as a printed list such as ``['a', "b"]``.

    Trims the text, drops one pair of enclosing brackets, splits on commas, then trims each part and strips
    single and then double quotes at its ends; parts are lower-cased and empty parts dropped; null -> [].
    """
    t = strip_ws(c)
    bracketed = t.startswith("[") & t.endswith("]")
    body = F.when(bracketed, t.substr(F.lit(2), F.length(t) - F.lit(2))).otherwise(t)
    parts = F.split(F.coalesce(body, F.lit("")), ",")

    def clean_part(p: Column) -> Column:
        p = strip_ws(p)
        p = F.regexp_replace(p, r"^'+|'+$", "")
        p = F.regexp_replace(p, r'^"+|"+$', "")
        return F.lower(p)

    return F.filter(F.transform(parts, clean_part), lambda p: p != F.lit(""))


def decode_tag_array(c: Column) -> Column:
    """Tags already stored as an array: trim and lower-case each element, keep blanks."""
    return F.coalesce(F.transform(c, lambda x: F.lower(strip_ws(x))), F.array().cast("array<string>"))

