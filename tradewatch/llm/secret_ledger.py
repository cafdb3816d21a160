"""Scan a version history for secrets, reading each distinct text once for each rule set.

Every version's text is named by its SHA-256 digest (its blob). A ledger table remembers which blobs
were scanned under which rule version and what was found. A run scans only the pairs that the ledger
lacks, then joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.tables import beside_rows, stored

LEDGER = "blob binary, rules string, findings array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; one counts if its group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class RuleSet:
    """``hints`` are groups of Java patterns, quick to search for. In every text in which a rule can
    match, all patterns of at least one group occur."""

    version: str
    rules: tuple[Rule, ...]
    hints: tuple[tuple[str, ...], ...]

    def hinted(self, text: Column) -> Column:
        return reduce(or_, [reduce(and_, [text.rlike(pattern) for pattern in group]) for group in self.hints])


#: A private key from its header to the END line. Where that is missing, the key's own header fields
#: and base64 lines count, whose breaks may be escaped or quoted; only the last line may be short.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----|"
    r"""(?:(?:\\[rn]|[\s"'>#*+,])*+(?:(?:Proc-Type|DEK-Info):\x20*\S++|[A-Za-z0-9+/]{20,}+={0,2}))*+"""
    r"""(?:(?:[\r\n]|\\n)[\s"'>]*+[A-Za-z0-9+/]++={0,2}(?=\x20*(?:[\r\n"'\\]|\Z)))?)""")

RULES = RuleSet("2", (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", PRIVATE_KEY, 0, 1),
), (
    (r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""", r"(?i:password|passwd|secret|token|api_?key)"),
    (r"AKIA[A-Z0-9]{14}",),
    (r"[0-9a-f]{16}",),
    (r"PRIVATE KEY-----",),
))


def find_secrets(text: str, rules: RuleSet = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding in code points, by start and then in rule order."""
    found = [(m.start(), i, rule.kind, m.end()) for i, rule in enumerate(rules.rules)
             for m in re.finditer(rule.pattern, text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(texts: pa.Array, rules: RuleSet) -> list[pa.Array]:
    found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py(), rules)] for t in texts]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return [pa.array(found, pa.list_(kind))]


def scan_history(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text",
                 rules: RuleSet = RULES) -> tuple[DataFrame, DataFrame]:
    """``(rows, additions)``: each row of ``versions`` as ``row`` with its ``findings``, and the
    ledger rows of this run, to be appended to the ledger for the next one.

    A null text is an empty one and has no findings. Equal texts are one blob, wherever they occur;
    repeated rows each get the findings. A text without any of the rules' hints can't match, so it
    enters the ledger with no findings and never leaves its partition.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One row per version, which holds the version itself only if its text may have findings.
    marked = stored(versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), rules.hinted(text).alias("hinted"),
                                    F.struct("*").alias("row"))
                    .select("blob", "hinted", F.when(F.col("hinted"), F.col("row")).alias("row")), "versions")
    if ledger is None:
        ledger = spark.createDataFrame([], LEDGER)
    known = ledger.where(F.col("rules") == rules.version)
    unseen = marked.groupBy("blob").agg(F.max("hinted").alias("hinted")).join(known, "blob", "left_anti")
    # One text for each blob: copies meet in their own partition first, so a hot blob moves little.
    texts = (marked.where("hinted").groupBy("blob").agg(F.min(F.col("row")[text_col]).alias("text"))
             .join(unseen.where("hinted"), "blob", "left_semi"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    scanned = beside_rows(texts, "text", lambda t: _scan(t, rules),
                          "findings array<struct<kind:string,start:int,end:int>>")
    additions = stored(
        scanned.select("row.blob", F.lit(rules.version).alias("rules"), "findings")
        .union(unseen.where("not hinted").select("blob", F.lit(rules.version), nothing)), "ledger")
    findings = additions.union(known.select("blob", "rules", "findings")).where(F.size("findings") > 0)
    joined = (marked.where("hinted").select("row", "blob").join(findings.select("blob", "findings"), "blob", "left")
              .select("row", F.coalesce("findings", nothing).alias("findings")))
    clean = versions.where(~rules.hinted(text)).select(F.struct("*").alias("row"), nothing)
    return joined.union(clean), additions


def scan_with_ledger(versions: DataFrame, folder: str, text_col: str = "text", rules: RuleSet = RULES) -> DataFrame:
    """The rows of :func:`scan_history`, with the ledger kept as Parquet in ``folder``.

    What the ledger knows is not scanned again, and what this run scanned is appended to it. The folder must be
    shared by all machines; it need not exist yet.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    rows, additions = scan_history(versions, ledger, text_col, rules)
    rows = stored(rows, "scanned")  # before the ledger grows
    additions.write.mode("append").parquet(folder)
    return rows


def redact(rows: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The rows of ``scan_history`` with every finding in their text replaced by ``mark``."""
    text, found = F.col("row")[text_col], F.col("findings")
    # Findings come by start; each step keeps the text between the furthest end so far and the next.
    state = F.aggregate(
        found, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, f: F.struct(
            F.when(f["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit(mark)))
            .otherwise(s["done"]).alias("done"), F.greatest(s["at"], f["end"]).alias("at")))
    clean = F.when(F.size(found) == 0, text).otherwise(
        F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return rows.select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")
