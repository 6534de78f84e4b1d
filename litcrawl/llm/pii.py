"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Email addresses, IPv4 addresses, payment cards and international phone numbers
count wherever they are well formed.  Bank account numbers (IBAN) need a right
checksum; identity and local phone numbers look like any other number, so only
a telling word nearby lifts them over the threshold.  Offsets are code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from litcrawl.llm.workers import map_batches

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
THRESHOLD = 0.5
CONTEXT_CHARS = 40

_DIGIT = re.compile("[0-9]")
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
# Characters of an account number by country; numbers of other countries may have any length.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBAN = {length: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
                            + (rf" ?[A-Z0-9]{{{length % 4}}}\b" if length % 4 else r"\b")) for length in range(34, 14, -1)}
_NATIONAL_ID = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Lower-case words that make a number of the kind likelier when they stand close by.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|correo|courriel|kontakt)\b"),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse|dirección)\b"),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|karte|tarjeta|carte)\b"),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b"),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id)\b"),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
}
# Score of a confirmed span without a telling word; such a word adds CONTEXT_BONUS.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_BONUS = 0.3


def luhn_valid(digits: str) -> bool:
    """The check digit of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(iban: str) -> bool:
    """The mod-97 check of international bank account numbers."""
    compact = iban.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: a pattern that starts with the local part would try every start of a long run.
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # What follows a number may look like more of it, so its country says where it ends.
    free = 0
    for start in _IBAN_START.finditer(text):
        if start.start() < free:
            continue
        known = _IBAN_LENGTHS.get(start[1])
        for length in (known,) if known else _IBAN:
            m = _IBAN[length].match(text, start.start())
            if m and iban_valid(m[0]):
                free = m.end()
                yield m.span()
                break


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn_valid(digits):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of the personal data in a text, by kind, then start.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    found = []
    for kind, start, end in _proposals(text or ""):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
        score = BASE_SCORE[kind] + (CONTEXT_BONUS if CONTEXT[kind].search(near) else 0.0)
        if score >= THRESHOLD:
            found.append((kind, start, end, min(1.0, score)))
    return found


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted((start, -end, kind) for kind, start, end, _ in find_spans(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, -end)
    return "".join([*parts, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

_SPANS_FIELD = StructField("spans", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
    StructField("score", DoubleType())])))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without ``text`` and with ``spans``: kind, start, end (exclusive) and score.

    Rows are treated one by one: nulls and empty texts get an empty list, repeated
    rows the same one.  An existing column named ``spans`` is replaced.
    """
    rest = [c for c in documents.columns if c not in (text, "spans")]
    kept = documents.select(*rest, text)

    def find(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), span)) for span in find_spans(value.as_py())]
                     for value in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _SPANS)], names=[*rest, "spans"])

    return map_batches(kept, find, StructType([*documents.select(*rest).schema.fields, _SPANS_FIELD]))


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; ``n_chars``, if there, is counted anew."""
    at = documents.columns.index("text")

    def clean(batches):
        for batch in batches:
            texts = pa.array((redact(value.as_py()) for value in batch.column(at)), pa.string())
            yield batch.set_column(at, "text", texts)

    out = map_batches(documents, clean, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else out
