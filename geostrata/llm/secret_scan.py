"""Scanning texts for secrets through a ledger of what has been scanned before.

Every version of every text is a blob, known by the SHA-256 of its bytes. The ledger
is a folder of Parquet files with one row per blob and scan: the rules that were
applied, each with its version, and what they found. A scan reads the ledger, applies
to each distinct blob only the rules it has not seen in their present version, appends
to the ledger, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostrata.llm.columns import with_columns


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
_LEDGER = "blob string, rules array<string>, found array<struct<start:int,end:int,rule:string>>"


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), 256)


def _apply(rules: tuple[Rule, ...]):
    def compute():
        ready = {r.version: (re.compile(r.pattern), r) for r in rules}

        def each(texts: pa.Array, rows: pa.RecordBatch):
            found = []
            for text, due in zip(pc.fill_null(texts, "").to_pylist(), rows.column("rules").to_pylist()):
                own = []
                for version in due:
                    pattern, rule = ready[version]
                    own += [{"start": m.start(), "end": m.end(), "rule": version} for m in pattern.finditer(text)
                            if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found.append(own)
            return [found]
        return each
    return compute


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return docs.sparkSession.read.schema(_LEDGER).parquet(f"{ledger}/*")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: structs (start, end, kind) in characters, by start, then in the rules' order.

    ``ledger`` is a folder shared by the cluster; it is created by the first scan and
    only ever added to. Null counts as the empty text, which holds no secret. Rows with
    equal texts get equal findings from one scan. Spans of different rules may overlap.
    A column named ``secrets`` is replaced.
    """
    versions = [r.version for r in rules]
    before = _read_ledger(docs, ledger)
    due = (docs.select(_blob(text).alias("blob"), F.col(f"`{text}`").cast("string").alias("text"))
           .groupBy("blob").agg(F.first("text").alias("text")))
    all_rules = F.array(*map(F.lit, versions))
    if before is None:
        due = due.withColumn("rules", all_rules)
    else:
        seen = before.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        due = (due.join(seen, "blob", "left")
               .withColumn("rules", F.array_except(all_rules, F.coalesce("seen", F.array().cast("array<string>"))))
               .where(F.size("rules") > 0).drop("seen"))
    scanned = with_columns(due, "text", "found array<struct<start:int,end:int,rule:string>>", _apply(rules), keep_text=False)
    scanned.write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")

    order = F.array_position(all_rules, F.col("f.rule"))
    found = (_read_ledger(docs, ledger).select("blob", F.explode("found").alias("f"))
             .where(F.col("f.rule").isin(versions))
             .groupBy("blob").agg(F.collect_set(F.struct("f.start", order.alias("at"), "f.end")).alias("found")))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    secrets = F.transform(F.array_sort("__found"), lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"), F.element_at(kinds, f["at"].cast("int")).alias("kind")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return (docs.drop("secrets").withColumn("__blob", _blob(text))
            .join(found.select(F.col("blob").alias("__blob"), F.col("found").alias("__found")), "__blob", "left")
            .withColumn("secrets", F.coalesce(secrets, none)).drop("__blob", "__found"))


def redacted(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced; overlapping spans become one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("upto"))
    cut = F.aggregate(secrets, start, lambda a, s: F.struct(
        F.when(s["start"] >= a["upto"],
               F.concat(a["out"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(mask)))
        .otherwise(a["out"]).alias("out"),
        F.greatest(a["upto"], s["end"]).alias("upto")))
    whole = F.concat(cut["out"], F.substring(text, cut["upto"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
