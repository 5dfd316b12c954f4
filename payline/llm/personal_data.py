"""Finding personal data in text by anchors.

One Aho-Corasick pass over a text stops at the signs that personal data cannot
do without: an at-sign, ``://``, a plus sign, digits, and words such as
``token`` or ``password``. At each stop a small parser for that kind of data
reads outwards to its boundaries and checks the result (octet range, check
digits, length), so text without anchors costs one pass and nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "iban", "secret")
#: Words that announce a credential.
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_OCTETS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"""://[^\s<>"'{}|\\^`]++""")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"""\w*+["']?\s*[=:]\s*["']?([A-Za-z0-9+/_-]{16,})""")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _passes_mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    """The automaton of all signs, each with the parser it calls for."""
    found = ahocorasick.Automaton()
    for sign, what in (("@", "@"), ("://", ":"), ("+", "+"), *((d, "0") for d in "0123456789")):
        found.add_word(sign, (what, len(sign)))
    for cue in SECRET_CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("s", len(form)))
    found.make_automaton()
    return found


def spans_of(text: str, signs: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of all personal data, in order.

    Each kind is read from left to right without overlaps. A candidate that
    fails its check is skipped whole.
    """
    out = []
    free = [0] * len(KINDS)  # where the next candidate of each kind may begin
    for last, (what, size) in signs.iter(text):
        at = last + 1 - size
        if what == "0":
            if at >= free[1]:
                if m := _OCTETS.match(text, at):
                    free[1] = m.end()
                    if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split(".")):
                        out.append((at, 1, m.end()))
                else:
                    free[1] = _DIGITS.match(text, at).end()
            if at >= free[2]:
                m = _CARD.match(text, at)
                free[2] = m.end() if m else at + 1
                if m and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _passes_luhn(digits):
                    out.append((at, 2, m.end()))
            if at - 2 >= free[5] and text[at - 1].isupper() and (m := _IBAN.match(text, at - 2)) and (
                    at == 2 or not text[at - 3].isalnum()) and _passes_mod97(m[0]):
                free[5] = m.end()
                out.append((at - 2, 5, m.end()))
        elif what == "@":
            begin = at
            while begin > free[0] and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at and (m := _DOMAIN.match(text, at + 1)):
                free[0] = m.end()
                out.append((begin, 0, m.end()))
        elif what == "+":
            if at >= free[3] and (m := _PHONE.match(text, at)):
                free[3] = m.end()
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    out.append((at, 3, m.end()))
        elif what == ":":
            begin = at
            while begin > free[4] and text[begin - 1].isascii() and text[begin - 1].isalpha():
                begin -= 1
            if begin < at and (m := _URL.match(text, at)):
                free[4] = m.end()
                out.append((begin, 4, m.end()))
        elif at >= free[6] and (m := _SECRET.match(text, last + 1)):
            free[6] = m.end()
            out.append((m.start(1), 6, m.end()))
    out.sort()
    return out


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns ``key`` and ``spans``: kind, start and end (exclusive) in code
    points, ordered by start and then by kind as in ``KINDS``. Null text is
    empty and has none.
    """
    kind = docs.schema[key].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = anchors()
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_of(t.as_py() or "", signs)]
                     for t in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "spans"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
            .mapInArrow(find, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("id", key))


def listed(spans):
    """``kind:start:end`` of the spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
