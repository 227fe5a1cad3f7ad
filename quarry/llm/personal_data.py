"""Personal data in texts: patterns propose, checksums confirm, context decides.

Four kinds are always reported when their pattern and check fit: e-mail
addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers. Bank accounts (IBAN, mod 97) are confirmed by their checksum. Weaker
finds, such as phone numbers without a country code or national identity
numbers, need a telling word nearby. Every find has a score from 0 to 1, which
such words raise.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "identity", "local_phone")

# An address is found at its sign; the name before it is read backwards, which takes linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Every number lies in a run of digits and signs; the other patterns only look inside such runs.
NUMBER_RUN = re.compile(r"[0-9][0-9 ().+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# An account ends where its country's length says, whatever capitals or digits follow after a blank.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
    "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 "
    "SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}
IBAN_FORM = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){%s}(?![A-Za-z0-9])"
IBANS = {country: re.compile(IBAN_FORM % (length - 4)) for country, length in IBAN_LENGTHS.items()}
OTHER_IBAN = re.compile(IBAN_FORM % "11,30")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Three, three and four digits, or any grouping of a whole number such as 01 23 45 67 89, 912 345 678 or 030 12345678.
LOCAL_PHONE = re.compile(
    r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
    r"|(?<![0-9+])(?<![0-9][ .-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![ .-]?[0-9])")

#: How sure a find is without a telling word nearby.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "identity": 0.4, "local_phone": 0.3}
CONTEXT_SCORE = 0.4
#: Finds outside BASE_KINDS need this score.
LEAST_SCORE = 0.6
_CALLING = r"\b(?:phone|t[eé]l|call|mobile?|fax|handy|m[oó]vil|cellulare|rufnummer|t[eé]l[eé]fono?|telefone|t[eé]l[eé]phone|portable)\b"
CONTEXT = {kind: re.compile(words, re.I) for kind, words in {
    "email": r"\b(?:e-?mail|mail|contact|write to|correo|courriel)\b",
    "ip": r"\b(?:ip|address|server|host|login|logged)\b",
    "card": r"\b(?:card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta)\b",
    "phone": _CALLING,
    "iban": r"\b(?:iban|account|bank|konto|compte|cuenta)\b",
    "identity": r"\b(?:ssn|social security|identity|id number)\b",
    "local_phone": _CALLING,
}.items()}
NEARBY = 40


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod_97(account: str) -> bool:
    """ISO 7064 check of an IBAN without blanks: letters count from 10, the head moves to the end."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        found = DOMAIN.match(text, at)
        if found:
            start = at
            while start > free and text[start - 1] in NAME_LETTERS:
                start -= 1
            if start < at:
                free = found.end()
                yield start, free
        at = text.find("@", at + 1)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def score_of(kind: str, text: str, start: int, end: int) -> float:
    """Start score of the kind, raised by a telling word within NEARBY characters."""
    near = text[max(0, start - NEARBY):start] + "\n" + text[end:end + NEARBY]
    return round(min(1.0, START_SCORE[kind] + CONTEXT_SCORE * bool(CONTEXT[kind].search(near))), 2)


def is_free(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether no span overlaps ``start`` to ``end``; spans ascend and do not overlap each other."""
    before = bisect_right(spans, (start, end))
    return (before == 0 or spans[before - 1][1] <= start) and (before == len(spans) or spans[before][0] >= end)


def covered(found: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
    """The parts of a text that finds cover, ascending and apart."""
    parts: list[tuple[int, int]] = []
    for start, _, end in sorted(found):
        if parts and start < parts[-1][1]:
            parts[-1] = (parts[-1][0], max(end, parts[-1][1]))
        else:
            parts.append((start, end))
    return parts


def find_spans(text: str) -> list[tuple[int, str, int, float]]:
    """All finds as (start, kind, end, score), by start and then by the order of KINDS. Ends are exclusive."""
    found = [(start, "email", end) for start, end in emails(text)]
    weak = []
    for run in NUMBER_RUN.finditer(text):
        low, high = run.span()
        if low >= 2 and text[low - 1].isupper():
            m = IBANS.get(text[low - 2:low], OTHER_IBAN).match(text, low - 2)
            if m and passes_mod_97(m[0].replace(" ", "")):
                found.append((m.start(), "iban", m.end()))
        if high - low < 7:  # the shortest address is 1.1.1.1
            continue
        low -= low > 0 and text[low - 1] == "+"
        for m in IP.finditer(text, low, high):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((m.start(), "ip", m.end()))
        for m in CARD.finditer(text, low, high):
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        for m in PHONE.finditer(text, low, high):
            if 9 <= len(digits_of(m[0])) <= 15:
                found.append((m.start(), "phone", m.end()))
        weak += [(m.start(), "identity", m.end()) for m in IDENTITY.finditer(text, max(0, low - 1), high)]
        weak += [(m.start(), "local_phone", m.end()) for m in LOCAL_PHONE.finditer(text, max(0, low - 1), high) if 9 <= len(digits_of(m[0])) <= 11]
    scored = [(start, kind, end, score_of(kind, text, start, end)) for start, kind, end in found]
    taken, done = covered(found) if weak else [], 0
    for start, kind, end in sorted(weak):
        if start >= done and is_free(taken, start, end):
            score = score_of(kind, text, start, end)
            if score >= LEAST_SCORE:
                scored.append((start, kind, end, score))
                done = end
    return sorted(scored, key=lambda s: (s[0], KINDS.index(s[1])))


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())]))


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    """Spans of personal data in each text, in code points, with their scores; none for null."""
    rows = [[{"kind": k, "start": s, "end": e, "score": p} for s, k, e, p in find_spans(text.as_py() or "")] for text in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))


@F.arrow_udf(StringType())
def masked_text(texts: pa.Array) -> pa.Array:
    """The texts with every find replaced by its kind in angle brackets; null stays null."""
    made = []
    for text in texts:
        text, parts, done = text.as_py(), [], 0
        for start, kind, end, _ in find_spans(text or ""):
            if end > done:
                parts += [text[done:start], f"<{kind}>"] if start >= done else []
                done = end
        made.append("".join([*parts, text[done:]]) if done else text)
    return pa.array(made, pa.string())


def without_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with all their columns and masked texts. A column ``n_chars`` is brought up to date."""
    masked = docs.withColumn("text", masked_text("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def joined(spans: F.Column) -> F.Column:
    """``kind:start:end`` of all spans, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Count and list the personal data of every document, with a score for each find."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
                        F.col("found.score").alias("scores"))
