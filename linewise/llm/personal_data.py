"""Find and mask personal data in texts, with built-in column functions only.

Patterns propose spans, checks confirm them (octet range, Luhn sum, mod-97, digit
counts), and words nearby adjust each span's score. Addresses, card and phone numbers
that pass their check always stay; the weaker kinds need a sufficient score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Countries by the number of characters in their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_number() -> str:
    """Account numbers as long as their country has them, so that a match ends where the number does."""
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    kinds = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
             for length, codes in ACCOUNT_LENGTHS.items()]
    kinds.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


#: Each pattern starts where a run of its characters starts and never backtracks over
#: it, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_number(),
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A character without which the pattern cannot match.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
BASE = ("email", "ip", "card", "phone")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
CONTEXT = {
    "email": r"e-?mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel|mobile|fax", "iban": r"iban|bank|account|transfer", "ssn": r"ssn|social|security|tax",
}
NEAR = 40


def _luhn(digits: Column) -> Column:
    """Whether a digit string's check sum is a multiple of ten."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(at % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number, country code moved to its end and letters as 10-35, is 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substring(moved, at, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _found(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind: kind, start, end (exclusive) in code points, and score."""
    pattern = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    entry = "struct<start:int,end:int,match:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{entry}>").alias("spans"))

    def place(state: Column, item: Column) -> Column:
        at = state["at"] + item["gap"]
        end = at + F.length(item["match"])
        span = F.struct(at.alias("start"), end.alias("end"), item["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    # Gaps and matches alternate, so positions are running lengths.
    items = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    spans = F.aggregate(items, start, place, lambda state: state["spans"])

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - NEAR, F.lit(0))
        around = F.lower(F.substring(text, begin + 1, span["end"] - begin + NEAR))
        near = F.when(around.rlike(CONTEXT[kind]), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(F.lit(1.0), SCORES[kind] + near).alias("score"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    return F.when(possible, F.transform(F.filter(spans, lambda s: _confirmed(kind, s["match"])), scored)).otherwise(none)


def find_personal_data(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Add ``found``: an array of spans ``(kind, start, end, score)`` by kind, then start.

    Spans count code points, end exclusive. Kinds come in the order email, ip, card, phone,
    iban, ssn; spans of different kinds may overlap. Null and empty texts have none. All
    other columns are kept, but for one named ``found``.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [_found(kind, text) if kind in BASE
             else F.filter(_found(kind, text), lambda s: s["score"] >= least_score) for kind in PATTERNS]
    return documents.withColumn("found", F.concat(*kinds))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def span_digest(documents: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind, and the spans written as text."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(documents.select("doc_id", "text")).select("doc_id", "found")
    counts = [F.size(F.filter("found", _is(kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each span by its kind in angle brackets, such as ``<email>``; overlaps merge into the first."""
    spans = F.array_sort("found", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                         .otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        tagged = F.concat(state["text"], kept, F.lit("<"), span["kind"], F.lit(">"))
        return F.when(span["start"] < state["at"], F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), tagged.alias("text")))

    masked = F.aggregate(spans, start, put, lambda s: F.concat(
        s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    return find_personal_data(documents).withColumn(
        "text", F.when(F.size("found") > 0, masked).otherwise(F.col("text"))).drop("found")
