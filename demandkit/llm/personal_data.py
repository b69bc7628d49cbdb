"""Finds personal data: patterns propose spans, validators and context decide.

E-mail addresses, IP addresses, card numbers and phone numbers count once
their form is valid (value ranges, digit counts, the Luhn checksum). Bank
account numbers (IBAN) must pass the mod-97 checksum. Social security numbers
and secrets (keys, tokens and passwords) have no checksum, so they count only
with a fitting word nearby. Context words raise the score of every kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import document_key, stored

MIN_SCORE = 0.5
CONTEXT = 40
# Stands between the texts before and after a match, where context words are looked for.
MATCH = "\x1f"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``needs`` is a pattern or text that every match contains."""

    name: str
    pattern: str
    needs: str
    score: float
    words: str


# Loops that cannot match otherwise are possessive, and starts inside a run are skipped:
# the matches are the same, but long runs take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9]", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-", 0.3, "ssn|social security"),
    # Letters and digits mixed, to which a name such as "token" is set. MATCH stands for the match itself.
    Kind("secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+={0,2}+", r"[A-Za-z0-9+/_-]{16}", 0.3,
         r"(?:key|token|secret|passw(?:or)?d|pwd|credentials?)[\"']?\s*[:=]\s*[\"']?" + MATCH + r"|bearer\s" + MATCH),
)
BASE = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum: from the right, every second digit doubles."""
    last = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substring(digits, last - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), last - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def iban_valid(text: Column) -> Column:
    """Whether an account number without spaces is 1 modulo 97, its first four characters last and A = 10."""
    turned = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, F.lit(1), F.lit(4)))

    def step(total: Column, char: Column) -> Column:
        letter = F.ascii(char) >= 65
        return F.when(letter, total * 100 + F.ascii(char) - 55).otherwise(total * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(n.between(12, 19), luhn_valid(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return iban_valid(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _proposals(docs: DataFrame, kind: Kind) -> DataFrame:
    """Matches of one kind: doc, kind, rank, start (0-based, in characters), match and the text around it."""
    text = F.col("text")
    likely = docs.where(F.contains(text, F.lit(kind.needs)) if kind.needs == "@" else text.rlike(kind.needs))
    found = likely.withColumn("found", F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).where(F.size("found") > 0)
    # The pieces between the matches tell where each match starts, and what surrounds it.
    cut = found.withColumn("pieces", F.split("text", kind.pattern, -1))
    parts = F.transform(
        "found",
        lambda m, i: F.struct(
            m.alias("match"),
            F.length(F.get("pieces", i)).alias("gap"),
            F.concat_ws(MATCH, F.right(F.get("pieces", i), F.lit(CONTEXT)), F.left(F.get("pieces", i + 1), F.lit(CONTEXT))).alias("around"),
        ),
    )
    rows = cut.select("doc", F.posexplode(parts).alias("i", "m")).select("doc", "i", "m.*")
    so_far = Window.partitionBy("doc").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.length("match")).over(so_far) - F.length("match")
    rows = rows.withColumn("start", start).where(_valid(kind.name, F.col("match")))
    bonus = F.when(F.lower("around").rlike(kind.words), 0.3).otherwise(0.0)
    return rows.select(
        "doc", F.lit(kind.name).alias("kind"), F.lit(KINDS.index(kind)).alias("rank"), "start",
        (F.col("start") + F.length("match")).alias("end"), "match", F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"),
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data: doc (its key), kind, rank, start, end, match and score.

    Positions count characters from 0, and ``end`` is exclusive. Spans of
    different kinds may overlap.
    """
    rows = docs.select(document_key().alias("doc"), "text")
    parts = [_proposals(rows, kind) for kind in KINDS]
    spans = parts[0]
    for part in parts[1:]:
        spans = spans.unionByName(part)
    return spans.where(F.col("score") >= MIN_SCORE)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the number of spans of each basic kind, and ``spans`` (kind, start, end, score).

    ``spans`` is sorted by start, then by kind in the order of ``KINDS``. Null
    and empty texts have none. Extra columns are ignored.
    """
    # A document has no more spans than characters, so its list stays within its size.
    spans = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "score")))
    counts = [F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in BASE]
    found = stored(personal_spans(docs).groupBy("doc").agg(spans.alias("spans"), *counts), "personal_data")
    rows = docs.select("doc_id", document_key().alias("doc")).join(found, "doc", "left")
    none = F.array().cast(found.schema["spans"].dataType)
    return rows.select("doc_id", *[F.coalesce(f"n_{n}", F.lit(0)).cast("bigint").alias(f"n_{n}") for n in BASE], F.coalesce("spans", none).alias("spans"))
