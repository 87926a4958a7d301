"""Personal data in text: plain and disguised e-mail and IP addresses, card and phone numbers.

Plain identifiers are found as they stand. For disguised ones a chain of transducers rewrites the text:
look-alike letters and digits of other scripts, spelled digits, and "at" and "dot" in words or brackets.
Each rewritten character remembers its place in the source, so a find maps back to the exact span.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypulse.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_LOCAL_WORD = _LOCAL.replace(".", "")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start at a run's first digit: the same finds as without, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα", "ABESIJKMHOPCTYXaesijopcyxhdqwABEZHIKMNOPTYXova"))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}

_WORD = "|".join(DIGIT_WORDS)
_SPELLED = re.compile(rf"(?<!\w)(?:{_WORD})(?:[\x20-](?:{_WORD})){{7,}}(?!\w)", re.IGNORECASE)
_MARK_AT = r"(?:\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?|\x20at\x20)"
_MARK_DOT = r"(?:\x20?[(\[{<]\x20?dot\x20?[)\]}>]\x20?|\x20dot\x20)"
_AT = re.compile(rf"@|{_MARK_AT}", re.IGNORECASE)
_DISGUISED_DOMAIN = re.compile(rf"[A-Za-z0-9-]++(?:(?:\.|{_MARK_DOT})[A-Za-z0-9-]++)+", re.IGNORECASE)
_DOT_BEFORE = re.compile(rf"(?:\.|{_MARK_DOT})\Z", re.IGNORECASE)
_DOT_LENGTH = len(" ( dot ) ")
# "jane.doe at example.org" is an address, "look at example.org" is not.
_BARE = re.compile(r"[a-z][a-z0-9%+-]*+[._][a-z0-9._%+-]+\x20at\x20(?:[a-z0-9-]+\.)+[a-z][a-z0-9-]*", re.IGNORECASE)
_MARKS = re.compile(rf"(?P<at>{_MARK_AT})|{_MARK_DOT}", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers as they stand, leftmost and without overlap in each kind."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            out.append((0, start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


class _Alike(dict):
    """For str.translate: the ASCII form of look-alikes and of other scripts' digits, found as needed."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOKALIKES.get(char, char)
        if code > 127 and (digit := unicodedata.decimal(char, None)) is not None:
            plain = str(digit)
        elif 0xFF01 <= code <= 0xFF5E:  # full-width forms
            plain = chr(code - 0xFEE0)
        self[code] = ord(plain)
        return self[code]


_ALIKE = _Alike()


def _rewrite(text: str, places: list[int] | range, pattern: re.Pattern, write) -> tuple[str, list[int] | range]:
    """Replace each match by `write(match)`; a written character takes the place of the match's share."""
    out, kept, done = [], [], 0
    for m in pattern.finditer(text):
        new = write(m)
        out += [text[done:m.start()], new]
        kept += places[done:m.start()]
        kept += [places[m.start() + k * (m.end() - m.start()) // len(new)] for k in range(len(new))]
        done = m.end()
    if not done:
        return text, places
    return "".join([*out, text[done:]]), [*kept, *places[done:]]


def _disguised(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of addresses in which words or brackets may stand for the at-sign and dots.

    A bare "at" needs more to tell it from prose: a disguised dot, or a name of several parts before it.
    """
    done, at = 0, _AT.search(text)
    while at:
        after, start = at.start() + 1, at.start()
        domain = _DISGUISED_DOMAIN.match(text, at.end())
        joint = start if domain else done
        while joint > done and text[joint - 1] in _LOCAL_WORD:
            start = joint
            while start > done and text[start - 1] in _LOCAL_WORD:
                start -= 1
            dot = _DOT_BEFORE.search(text[max(done, start - _DOT_LENGTH):start])
            joint = start - len(dot[0]) if dot else done
        if start < at.start():
            end = domain.end()
            if at[0].strip().lower() != "at" or _BARE.fullmatch(text, start, end) or any(not m["at"] for m in _MARKS.finditer(text, start, end)):
                yield start, end
                done = after = end
        at = _AT.search(text, after)


def deobfuscate(text: str) -> tuple[str, list[int] | range]:
    """The text without disguises, and each of its characters' place in the source; one more for the end."""
    plain = text if text.isascii() else text.translate(_ALIKE)
    places: list[int] | range = range(len(text) + 1)
    plain, places = _rewrite(plain, places, _SPELLED, lambda m: "".join(DIGIT_WORDS[w.lower()] for w in re.split("[ -]", m[0])))
    marks = [(start + k.start(), start + k.end(), "@" if k["at"] else ".") for start, end in _disguised(plain) for k in _MARKS.finditer(plain[start:end])]
    if marks:
        out, kept, done = [], [], 0
        for start, end, new in marks:
            out += [plain[done:start], new]
            kept += [*places[done:start], places[start]]
            done = end
        plain, places = "".join([*out, plain[done:]]), [*kept, *places[done:]]
    return plain, places


def find_identifiers(text: str) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, plain) in order of kind and start; disguised finds overlap no plain one."""
    found = find_plain(text)
    clear, places = deobfuscate(text)
    out = [(*f, True) for f in found]
    if clear != text:
        for kind, start, end in find_plain(clear):
            # The last character's share ends where the next one begins.
            a, b = places[start], places[end - 1] + 1
            while b < places[end] and not text[b].isspace() and places[end] - places[end - 1] > 1:
                b += 1
            if not any(a < e and s < b for _, s, e in found):
                out.append((kind, a, b, False))
    return sorted(out)


def _identifiers(column: pa.Array) -> pa.Array:
    """The spans of personal data in each text, by kind and start, in code points."""
    return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "plain": p} for k, s, e, p in find_identifiers(text.as_py() or "")]
                     for text in column],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])))


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add column `into`: the spans of personal data in each text.

    `plain` marks spans found as they stand; the others were disguised. Null and empty texts have
    none; each repeated row has its own. The column replaces one of the same name.
    """
    return docs.withColumn(into, F.arrow_udf(_identifiers, SPAN_TYPE).asNondeterministic()(F.col(text_col)))


def _redacted(column: pa.Array) -> pa.Array:
    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_identifiers(text or "")):
            if end > done:
                out += [text[done:start], f"[{KINDS[kind].upper()}]" if start >= done else ""]
                done = end
        return text if not out else "".join([*out, text[done:]])

    # A few rows at a time: as Python strings, the texts of a whole batch take several times its memory.
    parts = [pa.array([clean(text.as_py()) for text in column.slice(i, j - i)], pa.string()) for i, j in slices(column, 1 << 20)]
    return pa.concat_arrays(parts or [pa.array([], pa.string())])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind in brackets."""
    return docs.withColumn(text_col, F.arrow_udf(_redacted, "string")(F.col(text_col)))


def span_digest(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
