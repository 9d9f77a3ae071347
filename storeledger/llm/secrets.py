"""Find credentials in texts, linking the parts of multipart ones.

Three patterns are reported wherever they match: assignments to a secret's
name, access key ids and long hexadecimal strings.  Weaker hints (a user or
client name, a random-looking string, the address of a service) say little
alone.  They are reported only where complementary parts lie close together:
the places of identifiers, secrets and endpoints in a text are joined by
distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.rows import named_back, renamed

ASSIGN = ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
IDENTIFIER = ("(?i:\\b(?:access_?key_?id|client_?id|account|user(?:_?name)?|login))[\"']?\\x20*[:=]\\x20*[\"']?"
              "[A-Za-z0-9@._+-]{3,}")
RANDOM = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
ENDPOINT = "\\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\\x20\\x09-\\x0D\"'<>]+"
# In the order in which kinds that start at the same place are listed.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")
# Parts of one credential start at most this many characters apart.
SCOPE = 400
BLOCK = 256
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _scan(values: Column, first: Column) -> Column:
    """first, first + values[0], first + values[0] + values[1], ..."""
    return F.aggregate(values, F.array(first), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))


def sums_before(values: Column) -> Column:
    """For each of the integers ``values`` the sum of those before it.

    Worked out block by block, so that arrays of many thousands stay cheap.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
    offsets = F.slice(_scan(sums, F.lit(0)), F.lit(1), F.size(blocks))
    return F.flatten(F.zip_with(blocks, offsets, lambda b, s: F.slice(_scan(b, s), F.lit(1), F.size(b))))


def matches(text: Column, pattern: str, kind: str, wanted: Column | None = None, shortest: int = 0) -> Column:
    """Spans (start, kind, end) of the leftmost non-overlapping matches, in code points.

    Text between matches gives their places.  With ``shortest``, matches whose
    second group is shorter are left out.  Where ``wanted`` is false the text
    isn't searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(found, lambda m: F.length(m))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda g: F.length(g))
    starts = F.zip_with(sums_before(F.zip_with(gaps, lengths, lambda g, m: g + m)), gaps, lambda b, g: b + g)
    order = F.lit(KINDS.index(kind))
    spans = F.zip_with(starts, lengths, lambda s, n: F.struct(
        s.alias("start"), order.alias("kind"), (s + n).alias("end")))
    if shortest:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        spans = F.filter(F.zip_with(spans, values, lambda x, v: F.when(F.length(v) >= shortest, x)),
                         lambda x: x.isNotNull())
    some = F.regexp_like(text, F.lit(pattern))
    if wanted is not None:
        some = wanted & some
    return F.when(some, spans).otherwise(F.array()).cast(SPAN)


def near(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that start within SCOPE characters of one of ``others``."""
    return F.filter(spans, lambda x: F.exists(others, lambda y: F.abs(x["start"] - y["start"]) <= SCOPE))


def find_secrets(docs: DataFrame, text_col: str = "text", base_col: str = "base_spans",
                 all_col: str = "secret_spans") -> DataFrame:
    """``docs`` with two arrays of spans (start, kind, end) added, sorted by start.

    ``base_col`` has the matches of the three strong patterns, ``all_col`` also
    the weak parts that complement each other.  ``kind`` is a place in KINDS.
    An identifier counts with a secret near it, a random-looking string with an
    identifier near it, an endpoint with both.  Null texts count as empty.  The
    search works within each row, so it moves no text and repeated rows or
    very frequent secrets gather nowhere.
    """
    docs, names = renamed(docs)
    text = F.coalesce(F.col(names[text_col]), F.lit(""))
    strong = docs.select(
        "*", matches(text, ASSIGN, "assign", shortest=6).alias("s_assign"),
        matches(text, ACCESS, "access").alias("s_access"), matches(text, HEX, "hex").alias("s_hex"),
        matches(text, IDENTIFIER, "identifier").alias("s_identifier"))
    named = (F.size("s_identifier") > 0) | (F.size("s_access") > 0)
    mixed = lambda x: (F.substring(text, x["start"] + 1, x["end"] - x["start"])
                       .rlike("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"))
    weak = strong.select(
        "*", F.concat("s_identifier", "s_access").alias("s_names"),
        F.filter(matches(text, RANDOM, "random", named), mixed).alias("s_random"),
        matches(text, ENDPOINT, "endpoint", named).alias("s_endpoint"))
    secret = weak.select("*", F.concat("s_random", "s_assign", "s_hex").alias("s_secrets"))
    linked = F.concat(
        near(F.col("s_identifier"), F.col("s_secrets")), near(F.col("s_random"), F.col("s_names")),
        near(near(F.col("s_endpoint"), F.col("s_names")), F.col("s_secrets")))
    base = F.concat("s_assign", "s_access", "s_hex")
    return secret.select(*named_back(names, (base_col, all_col)), F.sort_array(base).alias(base_col),
                         F.sort_array(F.concat(base, linked)).alias(all_col))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the strong patterns, a digest of their spans, and all spans."""
    found = find_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    count = lambda k: F.size(F.filter("base_spans", lambda x: x["kind"] == KINDS.index(k))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("secret_spans")).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; null texts stay null.

    Overlapping spans are replaced as one.
    """
    docs, names = renamed(docs)
    found = find_secrets(docs, names[text_col], "s_base", "s_all")
    text = F.col(names[text_col])

    def step(acc: Column, x: Column) -> Column:
        fresh = x["start"] >= acc["at"]
        piece = F.concat(F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mask))
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], F.array(piece))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate("s_all", start, step, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return found.withColumn(names[text_col], F.when(F.size("s_all") > 0, clean).otherwise(text)).select(
        *named_back(names))
