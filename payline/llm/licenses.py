"""Finding licence statements in text with ordered signature rules.

Each rule has a pattern over the words of a text, a keyword, a priority and a
label. The keyword is looked up first, so a rule's pattern only runs on texts
that can match. Where detections overlap, one that lies inside another of higher
priority, or inside a longer one of the same priority, is dropped: the name of a
licence inside its full statement is not a second finding.

Everything is built from Spark SQL functions and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches whole words separated by single spaces, in any case."""

    label: str
    pattern: str
    keyword: str
    priority: int
    confidence: float
    base: bool = False


#: Phrases whose every occurrence counts and whose labels always stay.
PHRASES = (
    Rule("mit", "under the mit license", "license", 100, 1.0, True),
    Rule("apache-2", "apache license version 2", "license", 100, 1.0, True),
    Rule("cc-by-nc", "cc by nc", "nc", 100, 1.0, True),
)

#: Name pattern, keyword in it, and labels by version; "" is the label without one.
FAMILIES = (
    (r"(?:gnu )?affero general public licen[cs]e", "affero", {"3": "agpl-3", "": "agpl"}),
    (r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "general", {"2": "lgpl-2", "2 1": "lgpl-2.1", "3": "lgpl-3", "": "lgpl"}),
    (r"gnu (?:general public licen[cs]e|gpl)", "gnu", {"1": "gpl-1", "2": "gpl-2", "3": "gpl-3", "": "gpl"}),
    (r"gnu free documentation licen[cs]e", "documentation", {"1 1": "gfdl-1.1", "1 2": "gfdl-1.2", "1 3": "gfdl-1.3", "": "gfdl"}),
    (r"apache (?:software )?licen[cs]e", "apache", {"1": "apache-1", "1 1": "apache-1.1", "2": "apache-2", "": "apache"}),
    (r"mozilla public licen[cs]e", "mozilla", {"1": "mpl-1", "1 1": "mpl-1.1", "2": "mpl-2", "": "mpl"}),
    (r"eclipse public licen[cs]e", "eclipse", {"1": "epl-1", "2": "epl-2", "": "epl"}),
    (r"common development and distribution licen[cs]e", "distribution", {"1": "cddl-1", "1 1": "cddl-1.1", "": "cddl"}),
    (r"european union public licen[cs]e", "european", {"1 1": "eupl-1.1", "1 2": "eupl-1.2", "": "eupl"}),
    (r"artistic licen[cs]e", "artistic", {"1": "artistic-1", "2": "artistic-2", "": "artistic"}),
    (r"academic free licen[cs]e", "academic", {"2 1": "afl-2.1", "3": "afl-3", "": "afl"}),
    (r"open software licen[cs]e", "software", {"2 1": "osl-2.1", "3": "osl-3", "": "osl"}),
    (r"boost software licen[cs]e", "boost", {"1": "bsl-1", "": "bsl"}),
    (r"python software foundation licen[cs]e", "python", {"2": "psf-2", "": "psf"}),
    (r"microsoft public licen[cs]e", "microsoft", {"": "ms-pl"}),
    (r"zope public licen[cs]e", "zope", {"2 1": "zpl-2.1", "": "zpl"}),
    (r"sil open font licen[cs]e", "font", {"1 1": "ofl-1.1", "": "ofl"}),
    (r"open database licen[cs]e", "database", {"1": "odbl-1", "": "odbl"}),
    (r"universal permissive licen[cs]e", "permissive", {"1": "upl-1", "": "upl"}),
    (r"(?:the )?(?:mit|expat|x11) licen[cs]e", "licen", {"": "mit"}),
    (r"isc licen[cs]e", "isc", {"": "isc"}),
    (r"zlib(?: libpng)? licen[cs]e", "zlib", {"": "zlib"}),
    (r"(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause(?: licen[cs]e)?", "bsd", {"": "bsd-3-clause"}),
    (r"(?:simplified|freebsd|2 clause|two clause) (?:bsd )?licen[cs]e|bsd 2 clause(?: licen[cs]e)?", "bsd", {"": "bsd-2-clause"}),
    (r"creative commons cc0|cc0", "c0", {"1": "cc0-1", "": "cc0"}),
    (r"creative commons zero", "zero", {"1": "cc0-1", "": "cc0"}),
    (r"unlicense", "unlicense", {"": "unlicense"}),
    (r"do what the fuck you want to public licen[cs]e|wtfpl", "w", {"2": "wtfpl-2", "": "wtfpl"}),
)
#: Creative Commons terms: words in full, words in short, label.
CREATIVE_COMMONS = (
    ("attribution", "by", "cc-by"),
    ("attribution share ?alike", "by sa", "cc-by-sa"),
    ("attribution no ?deriv(?:ative)?s", "by nd", "cc-by-nd"),
    ("attribution non ?commercial", "by nc", "cc-by-nc"),
    ("attribution non ?commercial share ?alike", "by nc sa", "cc-by-nc-sa"),
    ("attribution non ?commercial no ?deriv(?:ative)?s", "by nc nd", "cc-by-nc-nd"),
)
#: Statement around a name, what it adds to the priority, confidence.
STATEMENTS = (
    ("{}", 0, 0.6),
    ("(?:licensed|released|distributed|available|published|made available) under (?:the )?(?:terms of )?(?:the )?{}", 2, 0.95),
    ("spdx license identifier {}", 3, 1.0),
)
#: Rights statements that name no licence.
NOTICES = (
    Rule("copyright", r"copyright (?:c )?(?:19|20)[0-9][0-9]", "copyright", 5, 0.4),
    Rule("all-rights-reserved", r"all rights reserved", "reserved", 6, 0.5),
    Rule("public-domain", r"(?:released|dedicated|placed) (?:in|in ?to|to) the public domain", "domain", 12, 0.9),
    Rule("proprietary", r"proprietary and confidential", "proprietary", 12, 0.8),
)


def signature_rules() -> tuple[Rule, ...]:
    """All rules, most specific first: every name by version and statement."""
    rules = list(PHRASES + NOTICES)
    for name, keyword, versions in FAMILIES:
        for version, label in versions.items():
            suffix = rf" (?:version |v)?{version}(?: 0)?(?: or (?:any )?later(?: version)?)?" if version else ""
            for form, more, confidence in STATEMENTS:
                rules.append(Rule(label, form.format(f"(?:{name}){suffix}"), keyword,
                                  10 + 10 * bool(version) + more, confidence))
    for full, short, label in CREATIVE_COMMONS:
        for version in ("", "1 0", "2 0", "2 5", "3 0", "4 0"):
            tail = f" {version}" if version else ""
            tag = f"{label}-{version.replace(' ', '.')}" if version else label
            for form, more, confidence in STATEMENTS:
                rules.append(Rule(tag, form.format(rf"(?:cc {short}|creative commons {full}(?: international| unported)?){tail}"),
                                  "c", 10 + 10 * bool(version) + short.count(" ") + more, confidence))
    return tuple(sorted(rules, key=lambda r: -r.priority))


def _words_in(text: Column) -> Column:
    """Number of words in a piece of ``" one two "``, counted by their leading space."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """All detections of a rule, with first word and word after the last."""
    pattern = F.concat(F.lit("(?i) (?:"), rule["pattern"], F.lit(")(?= )"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.split(words, pattern)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,stop:int>>").alias("done"))

    def step(state, pair):
        begin = state["at"] + _words_in(pair["gap"])
        stop = begin + _words_in(pair["hit"])
        return F.struct(stop.alias("at"), F.concat(state["done"], F.array(F.struct(
            begin.alias("begin"), stop.alias("stop")))).alias("done"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit"))
    spans = F.reduce(pairs, start, step, lambda s: s["done"])
    return F.transform(spans, lambda s: F.struct(
        s["begin"].alias("begin"), s["stop"].alias("stop"), rule["label"].alias("label"),
        rule["priority"].alias("priority"), rule["confidence"].alias("confidence"), rule["base"].alias("base")))


_DETECTIONS = "array<struct<begin:int,stop:int,label:string,priority:int,confidence:double,base:boolean>>"


def _without_contained(found: Column) -> Column:
    """Drop what lies inside a detection of higher rank; base phrases stay."""

    def beaten(x):
        return F.exists(found, lambda y: (y["begin"] <= x["begin"]) & (y["stop"] >= x["stop"]) & (
            (y["priority"] > x["priority"])
            | ((y["priority"] == x["priority"]) & (y["stop"] - y["begin"] > x["stop"] - x["begin"]))))

    return F.filter(found, lambda x: x["base"] | ~beaten(x))


def license_scan(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Licence statements of every document.

    Returns ``key``, ``n_words`` and ``detections``: first word, word after the
    last, label, priority, confidence, and whether it is one of ``PHRASES``.
    Words are runs of ASCII letters, digits and non-ASCII characters. Null text
    is empty and has no words; a text without a keyword has no detections.
    """
    rules = signature_rules() if rules is None else rules
    # One array literal holds the rules, so they travel inside the expression.
    table = F.from_json(F.lit(_as_json(rules)), "array<struct<label:string,pattern:string,keyword:string,"
                        "priority:int,confidence:double,base:boolean>>")
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.col("body"), _GAP, " "), F.lit(" "))
    suspects = reduce(lambda a, b: a | b, (F.col("body").rlike(p) for p in (
        rf"(?i)licen[cs]e|cc0|copyright|wtfpl|creative{_GAP}commons|rights{_GAP}reserved|public{_GAP}domain|proprietary",
        rf"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])(?:cc{_GAP}by|bsd{_GAP}[23]|gnu{_GAP}g)")))
    found = F.transform(F.array(words), lambda w: F.flatten(F.transform(
        F.filter(table, lambda r: F.contains(F.lower(w), r["keyword"])), lambda r: _places(w, r))))[0]
    return (docs.select(F.col(key), body.alias("body"))
            .select(F.col(key), F.regexp_count("body", F.lit(_WORD)).cast("long").alias("n_words"),
                    F.when(suspects, found).otherwise(F.array()).cast(_DETECTIONS).alias("found"))
            .select(key, "n_words", _without_contained(F.col("found")).alias("detections")))


def _as_json(rules: tuple[Rule, ...]) -> str:
    import json
    from dataclasses import asdict

    return json.dumps([asdict(r) for r in rules])


def label_list(detections: Column) -> Column:
    """Distinct labels, sorted, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda x: x["label"]))), ",")
