"""Finding licence notices in texts by ordered signature rules.

A signature is a regular expression for one way to name a licence, with a keyword
that any match, or what must stand before it, contains: only documents, parts and rules whose keyword occurs run an
expression at all.  Where detections overlap, the one of higher priority wins, and of
equal ones the longer, so "CC BY-NC 4.0" is not also reported as "CC BY".  Besides,
the bare phrases of ``PHRASES`` count wherever their words follow one another.

Everything is DataFrame functions on one row at a time; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table

# Phrases, as words in lower case, and the label each gives.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Characters between words; words are digits, letters and anything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every match of a phrase or signature holds one of these, or the word cc or mpl.
_KEYWORDS = ("licen", "domain", "commons", "rights", "wtfpl", "cc0", "gpl", "bsd", "apache", "hereby", "redistribution",
             "contributors", "plainly")
# Words on either side of a part of a text that are matched with it; no notice is longer.
_CONTEXT = 24


@dataclass(frozen=True)
class Signature:
    """``pattern`` applies to text in lower case with single spaces for all
    separators; ``strength`` says how surely a match means the licence."""

    label: str
    keyword: str
    pattern: str
    priority: int
    strength: float


# Licence titles: label, keyword, pattern.
_TITLES = [
    ("afl", "academic free", r"academic free licen[cs]e"),
    ("apsl", "apple public", r"apple public source licen[cs]e"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("beerware", "beer", r"beer ?ware licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(bsd 2 clause|simplified bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(bsd 3 clause|new bsd|modified bsd|revised bsd) licen[cs]e"),
    ("bsd", "bsd", r"bsd (style )?licen[cs]e"),
    ("bsl", "boost", r"boost software licen[cs]e"),
    ("busl", "business source", r"business source licen[cs]e"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cecill", "cecill", r"cecill( (b|c))? (free software )?licen[cs]e"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("ecl", "educational community", r"educational community licen[cs]e"),
    ("elastic", "elastic", r"elastic licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("gfdl", "free documentation", r"(gnu )?free documentation licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("lppl", "latex", r"latex project public licen[cs]e"),
    ("mit", "mit", r"(the )?mit (x11 )?licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa open source licen[cs]e"),
    ("odbl", "open database", r"open (data commons )?open database licen[cs]e|open database licen[cs]e"),
    ("ofl", "open font", r"(sil )?open font licen[cs]e"),
    ("osl", "open software", r"open software licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("public-domain", "public domain", r"(dedicated to|released into|in) the public domain"),
    ("python", "python", r"python software foundation licen[cs]e"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib( libpng)? licen[cs]e"),
    ("zope", "zope", r"zope public licen[cs]e"),
    ("all-rights-reserved", "all rights", r"all rights reserved"),
]
# Titles whose versions matter: label, keyword, pattern, versions.
_VERSIONED = [
    ("apache", "apache", r"apache (software )?licen[cs]e", ("1.0", "1.1", "2.0")),
    ("gpl", "general public", r"(gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", "lesser general", r"(gnu )?lesser general public licen[cs]e", ("2.1", "3")),
    ("agpl", "affero", r"(gnu )?affero general public licen[cs]e", ("1", "3")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1.0", "2.0")),
]
# Short names in running text: label, keyword, pattern.
_SHORT = [
    ("gpl", "gpl", r"(gnu )?gpl"), ("lgpl", "lgpl", r"(gnu )?lgpl"), ("agpl", "agpl", r"(gnu )?agpl"),
    ("bsd-2-clause", "2 clause", r"bsd 2 clause|2 clause bsd|two clause bsd"),
    ("bsd-3-clause", "3 clause", r"bsd 3 clause|3 clause bsd|three clause bsd"),
    ("bsd-4-clause", "4 clause", r"bsd 4 clause|4 clause bsd|four clause bsd"), ("0bsd", "0bsd", r"0bsd"),
]
_SHORT_VERSIONED = [("gpl", ("1", "2", "3")), ("lgpl", ("2", "2.1", "3")), ("agpl", ("1", "3")), ("mpl", ("1.0", "1.1", "2.0"))]
# Sentences of the licences themselves: label, keyword, pattern.
_BODIES = [
    ("mit", "hereby granted", r"permission is hereby granted( free of charge( to any person( obtaining a copy)?)?)?"),
    ("bsl", "person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby granted", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms( with or without modification)?"),
    ("bsd-3-clause", "contributors", r"neither the names? of (\S+ ){1,10}nor the names of (its|the|other) contributors"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to", r"do what the fuck you want to public licen[cs]e"),
]
# SPDX identifiers besides those of versioned titles; each is its label.
_SPDX = (
    "0bsd afl-3.0 apsl-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause "
    "bsd-3-clause-clear bsd-4-clause bsl-1.0 busl-1.1 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cecill-b cecill-c cpl-1.0 curl "
    "ecl-2.0 elastic-2.0 eupl-1.1 eupl-1.2 ftl gfdl-1.1 gfdl-1.2 gfdl-1.3 hpnd icu ijg isc libpng-2.0 lppl-1.3c mit mit-0 "
    "ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 php-3.01 postgresql psf-2.0 python-2.0 ruby sspl-1.0 "
    "unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1").split()
# What stands before an identifier, other ones of the same expression included.
_SPDX_START = r"(?<=\bspdx licen[cs]e identifier ([a-z0-9 ]{1,60} (or|and) )?)"
# Creative Commons: elements of a licence and how its long name spells them.
_COMMONS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(ative)?s", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s"}


def default_signatures() -> list[Signature]:
    """Titles, short names and sentences of licences, names with a version, short and long
    Creative Commons names, and SPDX identifiers with and without a version.  Versions have
    priority over plain names, and identifiers over both."""
    spdx = lambda name: _SPDX_START + r"\b" + name.replace("-", " ").replace(".", " ") + r"\b"
    rules = [Signature(label, word, rf"\b({pattern})\b", 1, 0.7) for label, word, pattern in _TITLES]
    rules += [Signature(label, word, rf"\b({pattern})\b", 1, 0.7) for label, word, pattern in _SHORT]
    rules += [Signature(label, word, rf"\b({pattern})\b", 1, 0.9) for label, word, pattern in _BODIES]
    rules += [Signature(label, "spdx", spdx(label), 3, 1.0) for label in _SPDX]
    for label, versions in _SHORT_VERSIONED:
        rules += [Signature(f"{label}-{v}", label, rf"\b(gnu )?{label} ?(version |v ?)?{v.replace('.', ' ')}\b", 2, 0.9) for v in versions]
    for label, word, pattern, versions in _VERSIONED:
        rules.append(Signature(label, word, rf"\b{pattern}\b", 1, 0.7))
        for version in versions:
            number = version.replace(".", " ")
            rules.append(Signature(f"{label}-{version}", word, rf"\b{pattern} (version |v ?)?{number}\b", 2, 1.0))
            rules.append(Signature(f"{label}-{version}", "spdx", spdx(f"{label}-{version}"), 3, 1.0))
    for element, name in _COMMONS.items():
        short = f"cc {element}".replace("-", " ")
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            tail = f" {version.replace('.', ' ')}" if version else ""
            label = f"cc-{element}-{version}".rstrip("-")
            priority, strength = (2, 1.0) if version else (1, 0.7)
            rules.append(Signature(label, "cc by", rf"\b{short}{tail}\b", priority, strength))
            if version:
                rules.append(Signature(label, "spdx", spdx(label), 3, 1.0))
            rules.append(Signature(label, "commons", rf"\bcreative commons {name}{tail}\b", priority, strength))
    return rules


# Where a word starts and ends; unlike for ``\\b``, an underscore is no part of it.
_START, _END = "(?<![a-z0-9])", "(?![a-z0-9])"


def _may_name_license(low: Column) -> Column:
    """The prefilter: whether a text in lower case can hold any notice."""
    named = (F.contains(low, F.lit("cc")) & low.rlike(rf"{_START}cc{_END}")) | (F.contains(low, F.lit("mpl")) & low.rlike(rf"{_START}mpl(v?[0-9]|{_END})"))
    for word in reversed(_KEYWORDS):
        named = F.contains(low, F.lit(word)) | named
    return named


def _lower(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def phrase_places(words: str) -> Column:
    """Where the phrases of ``PHRASES`` start in an array column of words."""
    tests = []
    for phrase, label in PHRASES.items():
        same = [f"{f'get({words}, i + {k})' if k else 'w'} = '{w}'" for k, w in enumerate(phrase.split())]
        tests.append(f"WHEN {' AND '.join(same)} THEN '{label}'")
    return F.expr(f"filter(transform({words}, (w, i) -> struct(i AS at, CASE {' '.join(tests)} END AS label)),"
                  " x -> x.label IS NOT NULL)")


def text_parts(words: str) -> Column:
    """Cuts an array column of words into parts of ``_CONTEXT`` words, each with as many
    words on both sides: ``line``, and from where to where in it matches of the part start.
    Only parts that may name a licence are kept, and equal ones once."""
    n = _CONTEXT
    part = (f"transform(filter(sequence(0, size({words}), {n}), i -> i < size({words})), i -> struct("
            f"array_join(slice({words}, greatest(i - {n}, 0) + 1, least(i, {n}) + {2 * n}), ' ') AS line, "
            f"if(i = 0, 0, length(array_join(slice({words}, greatest(i - {n}, 0) + 1, {n}), ' ')) + 1) AS low, "
            f"length(array_join(slice({words}, greatest(i - {n}, 0) + 1, least(i, {n}) + {n}), ' ')) AS high))")
    return F.array_distinct(F.filter(F.expr(part), lambda p: _may_name_license(p["line"])))


def signature_matches(parts: str, signatures: list[Signature]) -> Column:
    """All matches in an array column of text parts, those that another one outranks left out."""
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in vars(s).items())) for s in signatures))

    def matches(line: Column, rule: Column) -> Column:
        found = F.regexp_extract_all(line, rule["pattern"], F.lit(0))
        gaps = F.split(line, rule["pattern"])
        size = lambda texts: F.aggregate(texts, F.lit(0), lambda n, t: n + F.length(t))
        start = lambda k: size(F.slice(gaps, 1, k + 1)) + size(F.slice(found, 1, k))
        return F.transform(found, lambda m, k: F.struct(
            start(k).alias("start"), (start(k) + F.length(m)).alias("end"), rule["label"].alias("label"),
            rule["priority"].alias("priority"), rule["strength"].alias("strength")))

    def outranked(m: Column, other: Column) -> Column:
        inside = (other["start"] <= m["start"]) & (m["end"] <= other["end"]) & (
            other["end"] - other["start"] > m["end"] - m["start"])
        overlap = (other["start"] < m["end"]) & (m["start"] < other["end"])
        return overlap & ((other["priority"] > m["priority"]) | ((other["priority"] == m["priority"]) & inside))

    def of_part(part: Column) -> Column:
        line = part["line"]
        known = F.filter(rules, lambda r: F.contains(line, r["keyword"]))
        found = F.flatten(F.transform(known, lambda r: matches(line, r)))
        return F.filter(found, lambda m: (m["start"] >= part["low"]) & (m["start"] < part["high"])
                        & ~F.exists(found, lambda other: outranked(m, other)))
    return F.flatten(F.transform(parts, of_part))


def scan_licenses(docs: DataFrame, signatures: list[Signature] | None = None) -> DataFrame:
    """Per document, its number of words, the ``places`` of phrases and the signature
    ``matches``.  A null or empty text has none; repeated rows each get a row, extra
    columns are left out.  Notices may run over several lines."""
    signatures = default_signatures() if signatures is None else signatures
    text = F.coalesce("text", F.lit(""))
    named = F.col("named")
    return (docs.select("doc_id", text.alias("text"), F.lower(text).alias("low"))
            .select("doc_id", "text", _may_name_license(F.col("low")).alias("named"))
            .select("doc_id", F.size(F.array_remove(F.split("text", SEPARATORS), "")).cast("long").alias("n_words"),
                    F.when(named, F.array_remove(F.split(_lower(F.col("text")), SEPARATORS), "")).alias("words"))
            .select("doc_id", "n_words", "words", text_parts("words").alias("parts"))
            .select("doc_id", "n_words", F.coalesce(phrase_places("words"), F.expr("array()")).alias("places"),
                    F.coalesce(signature_matches("parts", signatures), F.expr("array()")).alias("matches")))


def run_license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Which licences each document names, where, and how surely."""
    found = scan_licenses(read_table(spark, path, "documents"))
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("matches", lambda m: m["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.greatest(F.array_max(F.transform("matches", lambda m: m["strength"])),
                      F.when(F.size("places") > 0, F.lit(0.5)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["at"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["at"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.coalesce(sure.cast("double"), F.lit(0.0)).alias("score"))
