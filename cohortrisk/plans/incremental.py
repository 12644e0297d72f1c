"""Persisted case and report tables, updated incrementally by quarter.

Each step commits its output per quarter and is skipped if that output already exists, so applying
a quarter is idempotent and an interrupted run resumes where it left off. A quarter is rejected if
its data has changed since it was applied, or if it arrives out of order. In either case the stored
history is no longer valid and must be rebuilt in a new folder.

Every table queried during an update is bucketed by its lookup key. Applying a quarter reads only
the buckets of the affected cases and reports, and shuffles only their rows.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.errors import InputError
from cohortrisk.functions.drugs import HIGH_RISK_SHARE, token_count
from cohortrisk.functions.values import string_array_sql
from cohortrisk.operators.key_filter import KeyFilter
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.lookup import Lookup
from cohortrisk.operators.skew import find_hot_keys, join_details, hint_shuffle_join
from cohortrisk.plans.cases import (
    CASE_COLUMNS,
    DEFAULT_RULES,
    RAW_COLUMNS,
    CaseRules,
    select_best_versions,
    deduplicate_domestic_reports,
    version_rank,
)
from cohortrisk.plans.mentions import explode_mentions, score_reports_from_shares
from cohortrisk.plans.reports import (
    LIST_COLUMNS,
    MERGED_COLUMNS,
    attach_lists,
    list_rows,
    with_scores,
)
from cohortrisk.session import run_in_parallel, create_small_table
from cohortrisk.sources import outputs
from cohortrisk.sources.batches import AppendOnlyTable, BatchTable, BucketedTable
from cohortrisk.sources.tables import ReportTables
from cohortrisk.workspace import checkpoint, checkpoint_with_total

_COLUMN_TYPES = {
    "row_id": "bigint",
    "caseversion": "double",
    "event_dt": "int",
    "rept_dt": "int",
    "num_drugs": "bigint",
}
_COMPARED_LIST_COLUMNS = ("drugname", "pt", "outc_cod")
_REPORT_AS_OF_KEYS = ["as_of", "primaryid"]
_HISTORY_SCHEMA = (
    "quarter_id string, n_reports long, n_added long, n_removed long, n_changed long,"
    " n_tokens long, n_high_risk long"
)
_INPUT_COLUMNS = {"demo": RAW_COLUMNS} | {
    kind: ("row_id", "quarter_id", "primaryid", *fields)
    for kind, fields in LIST_COLUMNS.items()
}

# Input fingerprints: quarter -> table kind -> [row count, hash of all values read].
Deliveries = dict[str, dict[str, list[int]]]


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns)


def list_quarters(*tables: DataFrame) -> list[str]:
    """Return the distinct quarters present in any of the tables, in ascending order."""
    quarter_ids = union_all(df.select("quarter_id") for df in tables).distinct()
    return sorted(quarter for (quarter,) in quarter_ids.collect())


def _hash_rows(kind: str, df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to a null column.
    hash_inputs = (
        f"{name}, isnull({name})" for name in _INPUT_COLUMNS[kind] if name in df.columns
    )
    return df.selectExpr(
        "quarter_id", f"'{kind}' AS kind", f"xxhash64({', '.join(hash_inputs)}) hash"
    )


def _fingerprint_deliveries(quarters: Sequence[str], **tables: DataFrame) -> Deliveries:
    hashed = union_all(_hash_rows(kind, df) for kind, df in tables.items())
    groups = hashed.where(F.col("quarter_id").isin(list(quarters))).groupBy(
        "quarter_id", "kind"
    )
    deliveries = {quarter: {} for quarter in sorted(quarters)}
    for quarter, kind, *fingerprint in groups.agg(
        F.count("*"), F.bit_xor("hash")
    ).collect():
        deliveries[quarter][kind] = fingerprint
    return deliveries


def _get_applied_deliveries(table: BatchTable) -> Deliveries:
    versions = table.additions().values()
    return {
        quarter: delivery
        for version in versions
        for quarter, delivery in version.facts["deliveries"].items()
    }


def _get_pending_deliveries(table: BatchTable, deliveries: Deliveries) -> Deliveries:
    """Return the unapplied deliveries. Raise ``InputError`` for a changed or out-of-order one."""
    applied = _get_applied_deliveries(table)
    for quarter, delivery in deliveries.items():
        if table.holds(quarter) and applied.get(quarter) != delivery:
            reason = (
                "has other rows than"
                if quarter in applied
                else "is older than quarters"
            )
            raise InputError(
                f"{quarter} {reason} applied before; start a new output folder"
            )
    return {
        quarter: delivery
        for quarter, delivery in deliveries.items()
        if quarter not in applied
    }


def _sizes(df: DataFrame, quarter_column: str) -> Counter:
    return Counter(dict(df.groupBy(quarter_column).count().collect()))


class CaseStore:
    """Stores the current best version of each case, with a change log.

    Non-domestic best versions are stored too, so a late-arriving lower version cannot replace them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CaseRules = DEFAULT_RULES
    ):
        schema = (
            f"row_id bigint, {_schema(CASE_COLUMNS)}, domestic boolean,"
            " previous_row_id bigint, previous_primaryid string"
        )
        self.table = BucketedTable(spark, folder, schema, ["caseid"])
        self._rules = rules

    def apply(self, demo: DataFrame, quarters: Sequence[str]) -> None:
        """Upsert cases from the given quarters, skipping quarters already applied."""
        self.merge(
            demo,
            _get_pending_deliveries(
                self.table, _fingerprint_deliveries(quarters, demo=demo)
            ),
        )

    def merge(self, demo: DataFrame, pending: Deliveries) -> None:
        """Upsert the ``pending`` deliveries one at a time, scanning ``demo`` only once."""
        if not pending:
            return
        incoming = demo.where(F.col("quarter_id").isin(*pending))
        candidates = checkpoint(
            select_best_versions(incoming, by=["quarter_id"], rules=self._rules)
        )
        row_counts = _sizes(candidates, "quarter_id")
        for quarter, delivery in pending.items():
            quarter_candidates = candidates.where(F.col("quarter_id") == quarter)
            upserts = self._winners(quarter_candidates, row_counts[quarter])
            self.table.add(
                quarter,
                upserts,
                n_rows=row_counts[quarter],
                deliveries={quarter: delivery},
            )

    def change_log(self) -> DataFrame:
        """Return one row per case insert or best-version update."""
        return self.table.changes().selectExpr(
            "row_id",
            "quarter_id",
            "caseid",
            "caseversion",
            "IF(previous_row_id IS NULL, 'insert', 'update') AS change_kind",
            "previous_row_id",
            "domestic",
        )

    def _winners(self, candidates: DataFrame, n_candidates: int) -> DataFrame:
        columns = ["caseid", "caseversion", "row_id", "primaryid"]
        case_filter = KeyFilter(candidates, ["caseid"], n_candidates)
        stored = self.table.read(columns, near=case_filter).select(
            F.expr("caseid AS stored_caseid"),
            version_rank().alias("stored_rank"),
            F.expr("row_id AS previous_row_id"),
            F.expr("primaryid AS previous_primaryid"),
        )
        return (
            candidates.withColumn("rank", version_rank())
            .join(hint_shuffle_join(stored), F.expr("caseid <=> stored_caseid"), "left")
            .where("stored_rank IS NULL OR rank < stored_rank")
        )


class ReportStore:
    """Stores the cleaned reports as of the last applied quarter.

    Only the reports affected by a quarter are rebuilt. Because every score changes each quarter,
    the store persists quarterly deltas of each drug's mention count and scores reports from them
    at read time. Multiple pending quarters share the passes that rebuild reports and count
    mentions, but are still committed one at a time.

    All detail rows are retained, since a later quarter may insert or restore their report. So are
    the *claims*, an index from each report ID to every case that has ever used it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CaseRules = DEFAULT_RULES
    ):
        self._spark = spark
        self._folder = folder
        self._cases = CaseStore(spark, f"{folder}/cases", rules)
        create_table = partial(BucketedTable, spark, keys=["primaryid"])
        self._details = {
            kind: create_table(
                f"{folder}/{kind}", _schema(_INPUT_COLUMNS[kind]), unique=False
            )
            for kind in LIST_COLUMNS
        }
        self._claims = create_table(
            f"{folder}/claims", _schema(["primaryid", "caseid"]), unique=False
        )
        self._reports = create_table(
            f"{folder}/reports",
            f"{_schema(MERGED_COLUMNS)}, as_of string, change_kind string, lists_changed boolean,"
            " previous_drugname string",
        )
        self._mentions = AppendOnlyTable(
            spark, f"{folder}/scores", "token string, n_mentions bigint, as_of string"
        )

    @property
    def quarters(self) -> list[str]:
        """The fully applied quarters. Writing the mention deltas is the last step of each."""
        return self._mentions.batches

    def apply(self, tables: ReportTables, quarters: Sequence[str]) -> None:
        """Ingest new quarters. ``tables`` only needs to contain the rows for ``quarters``."""
        deliveries = _fingerprint_deliveries(quarters, **tables._asdict())
        pending = _get_pending_deliveries(self._cases.table, deliveries)
        pending_details = {
            kind: _get_pending_deliveries(table, deliveries)
            for kind, table in self._details.items()
        }
        started = {
            quarter
            for table in self._details.values()
            for quarter in _get_applied_deliveries(table)
        }
        for quarter in sorted(started - {*self._cases.table.batches, *pending}):
            if pending and quarter < max(pending):
                raise InputError(
                    f"{quarter} was begun, and has to be applied before later ones"
                )
        run_in_parallel(
            self._spark,
            *(partial(self._keep, tables, *item) for item in pending_details.items()),
        )
        self._cases.merge(tables.demo, pending)
        if unindexed_quarters := self._due(self._claims):
            self._claims.add(
                unindexed_quarters[-1],
                self._cases.table.changes(since=unindexed_quarters[0]),
            )
        if unmerged_quarters := self._due(self._reports):
            rebuilt = checkpoint(self._rebuilt(unmerged_quarters))
            row_counts = _sizes(rebuilt, "as_of")
            for quarter in unmerged_quarters:
                changes = self._changes(
                    rebuilt.where(F.col("as_of") == quarter), row_counts[quarter]
                )
                self._reports.add(quarter, changes, n_rows=row_counts[quarter])
        if uncounted_quarters := self._due(self._mentions):
            deltas = explode_mentions(
                self._list_moves(uncounted_quarters), ["as_of", "sign"]
            )
            counts = checkpoint(
                deltas.groupBy("as_of", "token").agg(F.expr("sum(sign) n_mentions"))
            )
            for quarter in uncounted_quarters:
                self._mentions.add(quarter, counts.where(F.col("as_of") == quarter))

    def read(self) -> DataFrame:
        """Return the stored reports with their current scores."""
        if not (quarters := self.quarters):
            raise InputError(f"No quarter has been finished in {self._folder}")
        drug_lists = self._live_reports(["primaryid", "drugname"], through=quarters[-1])
        mentions = explode_mentions(drug_lists, ["primaryid"]).withColumn(
            "quarter", F.lit(quarters[-1])
        )
        scores = score_reports_from_shares(self._shares(quarters[-1:]), mentions)
        return with_scores(
            self._live_reports(MERGED_COLUMNS, through=quarters[-1]), scores
        )

    def history(self) -> DataFrame:
        """Return the table size and change counts for each fully applied quarter.

        Metrics are persisted once computed. If the set of high-risk drugs is unchanged, a new
        quarter's metrics are derived from its deltas alone. Otherwise all reports are rescored.
        """
        folder = f"{self._folder}/history"
        stored = outputs.find_current_version(self._spark, folder)
        rows, previous_high_risk = (
            (stored.facts["rows"], stored.facts["risky"]) if stored else ([], None)
        )
        if new_quarters := self.quarters[len(rows) :]:
            shares = (
                self._shares(new_quarters)
                .table.where(F.col("risk_score") > HIGH_RISK_SHARE)
                .collect()
            )
            high_risk = {
                q: sorted(row.token for row in shares if row.quarter == q)
                for q in new_quarters
            }
            if all(tokens == previous_high_risk for tokens in high_risk.values()):
                rows += self._figures(
                    high_risk, self._list_moves(new_quarters), rows[-1]
                )
            else:
                rows += self._figures(
                    high_risk, self._list_moves(self.quarters), Counter()
                )
            outputs.publish(
                self._spark,
                folder,
                lambda _: {"rows": rows, "risky": high_risk[new_quarters[-1]]},
            )
        return create_small_table(
            self._spark, (row.values() for row in rows), _HISTORY_SCHEMA
        )

    @staticmethod
    def _figures(
        high_risk: dict[str, list[str]], deltas: DataFrame, baseline: dict
    ) -> list[dict]:
        """Compute history rows from each quarter's high-risk drugs and all deltas since ``baseline``.

        Fewer than a hundred drugs can be high-risk at once, so this takes one pass and no shuffle.
        """

        def build_metrics(quarter: str) -> Column:
            in_quarter = F.col("as_of") == quarter
            sign = F.when(F.col("as_of") <= quarter, F.col("sign"))
            is_high_risk = F.arrays_overlap(
                "risky", F.expr(string_array_sql(high_risk[quarter]))
            )

            def running_total(name: str, delta: Column) -> Column:
                return (F.coalesce(F.sum(delta), F.lit(0)) + baseline[name]).alias(name)

            return F.struct(
                F.lit(quarter).alias("quarter_id"),
                running_total("n_reports", sign),
                F.count_if(in_quarter & F.expr("change_kind = 'insert'")).alias(
                    "n_added"
                ),
                F.count_if(in_quarter & F.expr("change_kind = 'delete'")).alias(
                    "n_removed"
                ),
                F.count_if(in_quarter & F.expr("lists_changed AND sign = 1")).alias(
                    "n_changed"
                ),
                running_total("n_tokens", sign * F.col("n_tokens")),
                running_total("n_high_risk", F.when(is_high_risk, sign)),
            )

        tokens = F.expr("transform(split(drugname, ','), piece -> trim(piece))")
        all_high_risk_tokens = F.expr(
            string_array_sql(sorted(set().union(*high_risk.values())))
        )
        derived_columns = {
            "risky": F.array_intersect(tokens, all_high_risk_tokens),
            "n_tokens": token_count(F.col("drugname")),
        }
        [totals] = (
            deltas.withColumns(derived_columns)
            .agg(*map(build_metrics, high_risk))
            .collect()
        )
        return [row.asDict() for row in totals]

    def _due(self, table: BatchTable) -> list[str]:
        return [
            quarter for quarter in self._cases.table.batches if not table.holds(quarter)
        ]

    def _keep(self, tables: ReportTables, kind: str, pending: Deliveries) -> None:
        if not pending:
            return
        incoming = getattr(tables, kind).where(F.col("quarter_id").isin(*pending))
        details = list_rows(incoming, kind, by=["quarter_id"])
        n_rows = sum(
            delivery[kind][0] for delivery in pending.values() if kind in delivery
        )
        self._details[kind].add(
            max(pending), details, n_rows=n_rows, deliveries=pending
        )

    def _live_reports(self, columns: Sequence[str], **read_options) -> DataFrame:
        reports = self._reports.read([*columns, "change_kind"], **read_options)
        return reports.where("change_kind != 'delete'").drop("change_kind")

    def _touched(self, quarters: list[str]) -> DataFrame:
        """Return the report IDs that gain or lose a case, or receive a detail row, in each quarter.

        IDs that lose a case are flagged as ``displaced``. Only these reports can become orphaned.
        """
        case_changes = self._cases.table.changes(since=quarters[0]).selectExpr(
            "quarter_id",
            "stack(2, primaryid, false, previous_primaryid, true) AS (primaryid, displaced)",
        )
        detail_changes = (
            table.changes(since=quarters[0]) for table in self._details.values()
        )
        report_ids = union_all([case_changes, *detail_changes]).withColumnRenamed(
            "quarter_id", "as_of"
        )
        affected = report_ids.where(F.col("as_of").isin(quarters)).where(
            "primaryid IS NOT NULL"
        )
        return affected.groupBy(_REPORT_AS_OF_KEYS).agg(
            F.expr("any(displaced IS TRUE) AS displaced")
        )

    def _rebuilt(self, quarters: list[str]) -> DataFrame:
        """Rebuild affected reports as of each quarter. IDs with no report get null non-key columns."""
        affected, n_affected = checkpoint_with_total(self._touched(quarters))
        affected_filter = KeyFilter(affected, ["primaryid"], n_affected)
        case_filter = KeyFilter(self._claims.read(near=affected_filter), ["caseid"])
        best_versions = self._cases.table.snapshots(quarters, "as_of", near=case_filter)
        deduplicated = deduplicate_domestic_reports(best_versions, ["as_of"])
        matched = affected.join(
            hint_shuffle_join(deduplicated), _REPORT_AS_OF_KEYS, "left"
        )
        affected = checkpoint(
            matched.where("row_id IS NOT NULL OR displaced").drop("displaced")
        )
        cases = affected.where("row_id IS NOT NULL")
        report_filter = KeyFilter(cases, ["primaryid"])

        def read_details_as_of(kind: str) -> DataFrame:
            details = self._details[kind].read(near=report_filter)
            hot_keys = find_hot_keys(details, ["primaryid"])
            joined = join_details(
                cases.select(_REPORT_AS_OF_KEYS), details, ["primaryid"], hot_keys
            )
            return joined.where("quarter_id <= as_of").drop("quarter_id")

        detail_dfs = run_in_parallel(
            self._spark, *(partial(read_details_as_of, kind) for kind in LIST_COLUMNS)
        )
        reports = attach_lists(cases, *detail_dfs, by=["as_of"])
        return affected.select(_REPORT_AS_OF_KEYS).join(
            hint_shuffle_join(reports), _REPORT_AS_OF_KEYS, "left"
        )

    def _changes(self, rebuilt: DataFrame, n_rebuilt: int) -> DataFrame:
        """Diff a quarter's rebuilt reports against the stored ones to get inserts, updates and deletes."""
        lists_sql = f"struct({', '.join(_COMPARED_LIST_COLUMNS)})"
        report_filter = KeyFilter(rebuilt, ["primaryid"], n_rebuilt)
        stored = self._live_reports(
            ["primaryid", *_COMPARED_LIST_COLUMNS], near=report_filter
        )
        return (
            rebuilt.withColumn(
                "new", F.expr(f"IF(num_drugs IS NULL, NULL, {lists_sql})")
            )
            .join(
                hint_shuffle_join(
                    stored.selectExpr("primaryid", f"{lists_sql} AS old")
                ),
                "primaryid",
                "left",
            )
            .where("old IS NOT NULL OR new IS NOT NULL")
            .selectExpr(
                "*",
                "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update')) AS change_kind",
                "(old != new) IS TRUE AS lists_changed",
                "old.drugname AS previous_drugname",
            )
        )

    def _list_moves(self, quarters: list[str]) -> DataFrame:
        """Return drug list deltas, with ``sign`` 1 for added lists and -1 for removed lists."""
        deltas = self._reports.changes(quarters[0], quarters[-1]).selectExpr(
            "as_of",
            "change_kind",
            "lists_changed",
            "stack(2, 1, drugname, -1, previous_drugname) AS (sign, drugname)",
        )
        return deltas.where("drugname IS NOT NULL")

    def _shares(self, quarters: list[str]) -> Lookup:
        """Build a lookup of each token's ``risk_score`` as of each ``quarter``."""
        counts = (
            self._mentions.read()
            .withColumn("quarter", F.explode(F.lit(quarters)))
            .where("as_of <= quarter")
            .groupBy("quarter", "token")
            .agg(F.sum("n_mentions").alias("n_mentions"))
            .where("n_mentions > 0")
        )
        lookup = Lookup.of(counts, ["quarter", "token"], "n_mentions")
        return lookup.with_share("risk_score", ["quarter"])
