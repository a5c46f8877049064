"""Secret scan that links the parts of a credential.

Strong patterns are reported wherever they match.  Weak parts (a user or key
identifier, a bare 40-character key, an endpoint) are common in clean text, so
one is reported only when the other parts of a credential lie within the same
scope: an identifier, a secret and an endpoint no further than ``SCOPE``
characters from it.  The scan is one pass of built-in expressions over each
text; linking sorts the few matches by position instead of pairing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strong kinds in report order: pattern, its group that holds the value, and the value's least length.
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    1,
    12,
)
STRONG = {
    "assign": ASSIGN,
    # Greedy runs of one character class: a run is long enough or holds no match at all.
    "access": (r"AKIA[A-Z0-9]{14,}+", 0, 18),
    "hex": (r"[0-9a-f]{16,}+", 0, 16),
}
# Weak parts: pattern and the role it plays in a credential.
WEAK = {
    "identifier": (r"(?i:user(?:name)?|login|account|client_id|key_id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}+", "id"),
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", "secret"),
    "endpoint": (r"(?i:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3)://[^\s\"'<>]{4,}+", "endpoint"),
}
ROLES = {"assign": "secret", "access": "id", "hex": "secret"} | {kind: role for kind, (_, role) in WEAK.items()}
# Characters within which the parts of one credential lie.
SCOPE = 300


def _matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` in text order, each with its length and the gap before it.

    Only texts with a match are split into the pieces between matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(found.alias("found"), value.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))
    rows = F.transform(
        parts,
        lambda x, i: F.struct(
            F.lit(list(ROLES).index(kind)).alias("order"),
            i.alias("nth"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["found"]).alias("length"),
            (F.length(x["value"]) >= least).alias("long"),
        ),
    )
    none = F.array().cast("array<struct<order:int,nth:int,gap:int,length:int,long:boolean>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), rows).otherwise(none)


def _near(role: str, scope: int) -> Column:
    """Whether a part of ``role`` lies within ``scope`` characters, in the same document."""
    place = F.when(F.col("role") == role, F.col("start"))
    rows = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.last(place, ignorenulls=True).over(rows.orderBy("start", "order"))
    after = F.last(place, ignorenulls=True).over(rows.orderBy(F.col("start").desc(), F.col("order").desc()))
    return F.coalesce(F.col("start") - before <= scope, F.lit(False)) | F.coalesce(after - F.col("start") <= scope, F.lit(False))


def scan_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every secret found in each text, one row per document.

    Returns ``doc_id, strong, spans``: arrays of (start, order, kind, end) by
    start, then kind.  ``strong`` holds the matches of the strong patterns and
    ``spans`` also the weak parts that complete a credential.  Positions count
    characters, the end is exclusive.  A null or empty text has no spans.
    Repeated rows are scanned one by one.
    """
    text = F.coalesce("text", F.lit(""))
    parts = [_matches(text, kind, *rule) for kind, rule in STRONG.items()]
    parts += [_matches(text, kind, pattern) for kind, (pattern, _) in WEAK.items()]
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*parts).alias("parts"))
    upto = Window.partitionBy("row", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds, roles = (F.array(*map(F.lit, names)) for names in (ROLES, ROLES.values()))
    rows = (
        found.select("doc_id", "row", F.explode_outer("parts").alias("part"))
        .select("doc_id", "row", "part.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(upto).cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("role", F.when(F.col("long"), F.get(roles, F.col("order"))))
    )
    linked = _near("id", scope) & _near("secret", scope) & _near("endpoint", scope)
    strong = F.col("long") & (F.col("order") < len(STRONG))
    span = F.struct("start", "order", F.get(kinds, F.col("order")).alias("kind"), "end")
    spans = (
        rows.withColumn("kept", strong | (F.col("long") & linked))
        .groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(strong, span))).alias("strong"),
            F.sort_array(F.collect_list(F.when(F.col("kept"), span))).alias("spans"),
        )
    )
    return spans.drop("row")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
