"""Secret scans over version histories, with a ledger of what was scanned before.

Every version's text is addressed by its SHA-256.  The ledger holds one row for
each text and rule version that was ever scanned, with the spans found, so a
scan reads only texts that are new, or known texts under rules that are new.
Findings are then joined back to every path and version that carries the text.
All steps are DataFrame operations; spans come from built-in regular expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.tables import free_name, splittable
from wharf.llm.text import let

LEDGER_SCHEMA = "blob binary, rule_version string, kind string, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern without look-around; matches whose ``group`` is shorter than ``min_chars`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule does, so that changed rules scan everything again."""
        parts = "\x00".join([self.kind, self.pattern, str(self.group), str(self.min_chars)])
        return hashlib.sha256(parts.encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    # Greedy runs: a run of at least 24 matches as a whole, and shorter ones need no match.
    SecretRule("hex", r"[0-9a-f]{24,}", min_chars=24),
)
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)


def _spans(text: Column, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)

    def placed(pieces: Column, found: Column, kept: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(pieces, i))
            end = start + F.length(F.get(found, i))
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            wanted = F.length(F.get(kept, i)) >= rule.min_chars
            return F.struct(
                end.alias("at"), F.when(wanted, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans")
            )

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), empty, step, lambda acc: acc["spans"])

    def located(found: Column) -> Column:
        kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
        return let(F.split(text, rule.pattern, -1), lambda pieces: let(kept, lambda k: placed(pieces, found, k)))

    return F.when(
        text.rlike(rule.pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), located)
    ).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def scan_versions(
    versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES, text: str = "text"
) -> DataFrame:
    """Scan what the ledger has not seen, then add ``secrets`` to every version.

    ``versions`` has a row for every path and version; ``ledger`` is a folder
    that all executors reach and that is created on first use.  ``secrets`` is
    an array of (start, rank, end, kind), by start and then by the order of
    ``rules``; it is empty for texts without findings and for NULL texts.  An
    input column named ``secrets`` is replaced; repeated rows are all returned.

    A scan that fails before its ledger write leaves the ledger as it was.  Two
    scans at the same time may both record a text; the findings are the same
    and count once.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    wanted = {rule.version: rank for rank, rule in enumerate(rules)}
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))

    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule_version").isin(*wanted))
    seen_rules = seen.groupBy("blob").agg(F.collect_set("rule_version").alias("seen"))
    unseen = (
        versions.select(blob.alias("blob"), F.col(text).alias("body"))
        .where(F.col("body").isNotNull())
        .dropDuplicates(["blob"])
        .join(seen_rules, "blob", "left")
        .where(F.size(F.coalesce("seen", F.array().cast("array<string>"))) < len(wanted))
    )
    per_rule = F.array(
        *(
            F.when(
                ~F.coalesce(F.array_contains("seen", rule.version), F.lit(False)),
                F.struct(
                    F.lit(rule.version).alias("rule_version"),
                    F.lit(rule.kind).alias("kind"),
                    _spans(F.col("body"), rule).alias("spans"),
                ),
            )
            for rule in rules
        )
    )
    (
        unseen.select("blob", F.explode(F.filter(per_rule, lambda x: x.isNotNull())).alias("found"))
        .select("blob", "found.*")
        .write.mode("append")
        .parquet(ledger)
    )

    rank = reduce(lambda rest, v: F.when(F.col("rule_version") == v, wanted[v]).otherwise(rest), wanted, F.lit(-1))
    findings = splittable(
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger)
        .where(F.col("rule_version").isin(*wanted) & (F.size("spans") > 0))
        .select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_set(F.struct(F.col("span.start"), F.col("rank"), F.col("span.end"), F.col("kind")))
            ).alias("secrets")
        )
    )
    key = free_name(versions, "blob")
    return (
        versions.withColumn(key, blob)
        .drop("secrets")
        .join(findings.withColumnRenamed("blob", key), key, "left")
        .drop(key)
        .withColumn(
            "secrets",
            F.coalesce("secrets", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")),
        )
    )
