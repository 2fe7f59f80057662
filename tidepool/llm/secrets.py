"""Credentials in documents, single and in parts, with built-in functions only.

Patterns that are strong evidence on their own are always reported: assigned
passwords and tokens, access key ids, long hexadecimal strings, private keys
and tokens in the form of a known service.  Weak
candidates (an account name, a short password, a random-looking string, a
service address) are common in harmless text; each is reported only where the
parts that would make it usable stand close by.  An address can hold such parts
itself, as in ``postgres://user:password@host``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import written
from tidepool.session import run_folder

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
VALUE = ASSIGNED + r"([A-Za-z0-9+/_.=-]+)"
SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ADDRESS_REST = r"""[^\x09-\x0D\x20"'<>]+"""
KEY_LABEL = r"[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----"
# A private key up to its end line or, if that is missing, its lines of key text.
PRIVATE_KEY = (rf"-----BEGIN\x20{KEY_LABEL}(?:(?:[^-]*+-{{1,4}}(?!-)){{0,9}}[^-]*+-----END\x20{KEY_LABEL}"
               r"|(?:[\x20\r\n]*+[A-Za-z0-9+/=]{32,}+){1,200})")
# Prefixes of GitHub, GitLab, Slack, Stripe, Google and npm tokens, signed web
# tokens, and what follows the word Bearer.
SERVICE_TOKEN = (r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|glpat-[A-Za-z0-9_-]{20,}"
                 r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
                 r"|npm_[A-Za-z0-9]{30,}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"
                 r"|[Bb]earer\x20+(?=[A-Za-z._~+/-]*[0-9])[A-Za-z0-9._~+/-]{16,}=*)")
# Kind, pattern, part of a credential, least length of the value (of the last
# group for assignments).  Base kinds come first, then others that are strong
# evidence; the rest are weak.
KINDS = (
    ("assign", SECRET_NAME + VALUE, "key", 12),
    ("access", r"AKIA[A-Z0-9]+", "account", 18),
    ("hex", r"[0-9a-f]{16,}", "key", 16),
    ("private_key", PRIVATE_KEY, "key", 1),
    ("service_token", SERVICE_TOKEN, "key", 1),
    ("identifier", r"(?i:client_?id|access_?key_?id|account|user_?name|user|login)" + VALUE,
     "account", 3),
    ("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", "key", 20),
    # Known services, and any address with a password.
    ("endpoint", r"(?:(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://"
     r"""|(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://(?=[^\x09-\x0D\x20"'<>/?#:@]*:[^\x09-\x0D\x20"'<>/?#]+@))"""
     + ADDRESS_REST, "place", 8),
    # Assigned values of any length and with any signs; base spans cover the long ones.
    ("password", SECRET_NAME + ASSIGNED + r"""[^\x09-\x0D\x20"'<>,;&]+""", "key", 1),
)
BASE_KINDS, STRONG_KINDS = 3, 5
RANDOM, ENDPOINT = (next(n for n, kind in enumerate(KINDS) if kind[0] == name) for name in ("random", "endpoint"))
# Texts without any of a kind's marks are not searched for it.  Random strings
# count only with a digit.
MARKS = {"assign": (":", "="), "access": ("AKIA",), "private_key": ("PRIVATE KEY",), "identifier": (":", "="),
         "service_token": ("_", "glpat-", "xox", "AIza", "eyJ", "earer "), "random": tuple("0123456789"),
         "endpoint": ("://",), "password": (":", "=")}
# Parts inside an address.  One with a password but no user name is for the
# service's default account.
ADDRESS_PARTS = {"account": r"://(?:[^/?#:@]+@|[^/?#:@]*:[^/?#]+@)", "key": r"://[^/?#:@]*:[^/?#]+@"}
# The parts that must stand near a weak candidate of each part.
COMPLEMENTS = {"account": ["key"], "key": ["account"], "place": ["account", "key"]}


def _matches(text: Column, number: int) -> Column:
    """Every match of a kind with the length of the text between matches."""
    name, pattern, _, _ = KINDS[number]
    if name in MARKS:
        text = F.when(reduce(Column.__or__, [text.contains(mark) for mark in MARKS[name]]), text)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    return F.when(F.size(found) > 0, F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match")),
        lambda m: F.struct(F.lit(number).alias("kind"), m["gap"].alias("gap"),
                           m["match"].alias("match"))))


def _holds(kind: Column, match: Column) -> Column:
    """Whether a match is long enough and, for random strings, mixed enough."""
    value = {True: F.regexp_extract(match, VALUE + "$", 1), False: match}
    long = reduce(lambda rest, n: F.when(kind == n, F.length(value[VALUE in KINDS[n][1]])
                                         >= KINDS[n][3]).otherwise(rest),
                  range(len(KINDS)), F.lit(False))
    mixed = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return long & ((kind != RANDOM) | mixed)


def _part(kind: Column) -> Column:
    return F.element_at(F.array(*(F.lit(part) for _, _, part, _ in KINDS)), kind + 1)


def _parts(kind: Column, match: Column) -> Column:
    """The match's own part and, for an address, those inside it."""
    held = F.array(*(F.when(match.rlike(pattern), F.lit(part)) for part, pattern in ADDRESS_PARTS.items()))
    own = F.array(_part(kind))
    return F.when(_part(kind) == "place", F.concat(own, F.array_compact(held))).otherwise(own)


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """Weak spans with every complementary part within ``scope`` code points.

    An interval join on cells of ``scope`` code points: a cell is represented
    by its first and last span of each part, which decide whether one is in
    reach, so a cell full of parts costs no more than one.
    """
    cell = F.floor(F.col("start") / scope)
    parts = spans.select("at", "start", F.explode("parts").alias("part")).groupBy(
        "at", cell.alias("cell"), "part").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = (spans.where(F.col("kind") >= STRONG_KINDS)
            .withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
            .withColumn("own", _part(F.col("kind"))))
    near = (F.least(F.abs(F.col("start") - F.col("first")), F.abs(F.col("start") - F.col("last")))
            <= scope)
    reached = F.collect_set("part")
    complete = reduce(lambda rest, own: F.when(F.col("own") == own, reduce(Column.__and__, [
        F.array_contains("reached", p) for p in COMPLEMENTS[own]])).otherwise(rest),
                      COMPLEMENTS, F.lit(False))
    return (weak.join(parts, ["at", "cell"]).where(near & (F.col("part") != F.col("own")))
            .groupBy("at", "kind", "start", "end", "own").agg(reached.alias("reached"))
            .where(complete).select("at", "kind", "start", "end"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = 300, folder: str | None = None) -> DataFrame:
    """``doc_id, text_key, base, known, linked`` for every row of ``docs``.

    The last three are arrays of ``start, kind_order, end, kind`` in code
    points, end exclusive, sorted.  ``known`` holds private keys and tokens of
    known services, ``linked`` the weak candidates that complementary parts
    within ``scope`` code points confirm.  Parts of a web address do not count
    as random keys.  Null and
    empty texts have empty arrays.  ``text_key`` is a hash of the text, which
    tells rows with equal or null ids apart.
    """
    folder = folder or run_folder(docs.sparkSession, "find_secrets")
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = written(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        *(_matches(text, n).alias(f"found_{n}") for n in range(len(KINDS))))
        .withColumn("at", F.monotonically_increasing_id()), folder, "scanned")
    found = reduce(DataFrame.union, [
        scanned.where(f"found_{n} IS NOT NULL").select("at", F.posexplode(f"found_{n}"))
        for n in range(len(KINDS))]).select("at", "pos", "col.*")
    before = Window.partitionBy("at", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    placed = (found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(before))
              .withColumn("start", F.col("end") - F.length("match"))
              .where(_holds(F.col("kind"), F.col("match"))))
    # A weak candidate inside a strong span is that secret once more.
    earlier = (Window.partitionBy("at").orderBy("start", "kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    strong_end = F.max(F.when(F.col("kind") < STRONG_KINDS, F.col("end"))).over(earlier)
    address_end = F.max(F.when(F.col("kind") == ENDPOINT, F.col("end"))).over(earlier)
    spans = written(placed.withColumns({"covered": strong_end, "address": address_end})
                    .where(f"kind < {STRONG_KINDS} OR covered IS NULL OR covered < end")
                    .where(f"kind != {RANDOM} OR address IS NULL OR address < end")
                    .select("at", "kind", "start", "end",
                            _parts(F.col("kind"), F.col("match")).alias("parts")),
                    folder, "spans")
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    span = F.struct("start", F.col("kind").alias("kind_order"), "end",
                    F.element_at(names, F.col("kind") + 1).alias("kind"))
    kind = F.col("kind")
    groups = {"base": kind < BASE_KINDS, "known": (kind >= BASE_KINDS) & (kind < STRONG_KINDS),
              "linked": kind >= STRONG_KINDS}
    strong = spans.where(kind < STRONG_KINDS).select("at", "kind", "start", "end")
    kept = strong.union(_linked(spans, scope)).groupBy("at").agg(
        *(F.sort_array(F.collect_list(F.when(held, span))).alias(name) for name, held in groups.items()))
    none = F.array().cast("array<struct<start:bigint,kind_order:int,end:bigint,kind:string>>")
    return scanned.select("at", "doc_id", "text_key").join(kept, "at", "left").select(
        "doc_id", "text_key", *(F.coalesce(name, none).alias(name) for name in groups))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   mark: str = "[removed]", scope: int = 300) -> DataFrame:
    """``docs`` with every reported secret replaced by ``mark``.

    Columns and rows stay; texts without secrets, null texts included, are
    unchanged.
    """
    secrets = find_secrets(docs, id_col, text_col, scope).select(
        F.col("doc_id").alias("_secret_id"), F.col("text_key").alias("_secret_key"),
        F.sort_array(F.concat("base", "known", "linked")).alias("_secret_spans")
    ).where(F.size("_secret_spans") > 0).dropDuplicates(["_secret_id", "_secret_key"])
    text = F.col(text_col)

    def cut(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["upto"]
        gap = text.substr((done["upto"] + 1).cast("int"), (s["start"] - done["upto"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(done["out"], gap, F.lit(mark)))
                        .otherwise(done["out"]).alias("out"),
                        F.greatest(done["upto"], s["end"]).alias("upto"))

    redacted = F.aggregate(
        "_secret_spans", F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("upto")), cut,
        lambda done: F.concat(done["out"], text.substr((done["upto"] + 1).cast("int"), F.length(text))))
    return (docs.join(secrets, docs[id_col].eqNullSafe(secrets["_secret_id"])
                      & (F.xxhash64(text) == secrets["_secret_key"]), "left")
            .withColumn(text_col, F.when(F.col("_secret_spans").isNull(), text).otherwise(redacted))
            .select(*docs.columns))
