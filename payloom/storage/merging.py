"""Merge-on-read rules that deduplicate or aggregate rows with the same key across writes.

Every rule is associative and commutative: pre-reducing any subset of the rows gives the same final result. A writer
can therefore reduce and append only its own batch, deferring the full merge to readers and compaction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.frames import first_per_key, union_all
from payloom.operators.key_filters import (
    filter_by_keys,
    count_by_key,
    reduce_duplicate_keys,
)
from payloom.storage.scratch import materialize_if_large


@dataclass(frozen=True)
class MergeRule:
    """A rule that keeps one row per value of ``keys``, using null-safe key comparison.

    Attributes:
        precedence: SQL ordering expressions. The first row in descending order, nulls last, is kept.
        totals: columns to aggregate over all rows of the key instead, mapped to ``sum``, ``min`` or ``max``.
        scope: an SQL predicate selecting the rows the rule applies to.
        spares_unranked: whether to keep all rows whose first precedence value is null, until a row with the same
            key and a non-null value supersedes them.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    scope: str = "true"
    spares_unranked: bool = False

    def reduce(self, df: DataFrame) -> DataFrame:
        """Return the in-scope rows, merged by key."""
        ranked_df = self.ranked(df)
        if not self.spares_unranked:
            return self._winners(ranked_df)
        key_counts = materialize_if_large(count_by_key(ranked_df, self.keys))
        merged_df = reduce_duplicate_keys(
            ranked_df, key_counts, self.keys, self._winners
        )
        unranked_df = df.filter(self.scope).filter(f"{self.precedence[0]} IS NULL")
        return merged_df.unionByName(
            filter_by_keys(unranked_df, key_counts, self.keys, "left_anti")
        )

    def ranked(self, df: DataFrame) -> DataFrame:
        """Return the in-scope rows that can supersede other rows."""
        in_scope_df = df.filter(self.scope)
        return (
            in_scope_df.filter(f"{self.precedence[0]} IS NOT NULL")
            if self.spares_unranked
            else in_scope_df
        )

    def matched(
        self, df: DataFrame, other_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Semi-join the in-scope rows of ``df`` and ``other_df`` on the keys, or anti-join with ``left_anti``."""
        keys_df = materialize_if_large(
            other_df.filter(self.scope).select(*self.keys).distinct()
        )
        return filter_by_keys(df.filter(self.scope), keys_df, self.keys, how)

    def _winners(self, df: DataFrame) -> DataFrame:
        return (
            self._with_totals(df)
            if self.totals
            else first_per_key(df, self.keys, self._best_first())
        )

    def _best_first(self) -> list:
        return [F.expr(expr).desc_nulls_last() for expr in self.precedence]

    def _with_totals(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        agg_exprs = [
            F.expr(f"CAST({func}({name}) AS {dtypes[name]}) AS {name}")
            for name, func in self.totals.items()
        ]
        other_cols = [
            name for name in df.columns if name not in (*self.keys, *self.totals)
        ]
        if not other_cols:
            return df.groupBy(*self.keys).agg(*agg_exprs)
        top_row = F.max_by(
            F.struct(*other_cols), F.struct(*map(F.expr, self.precedence))
        ).alias("_winner")
        return (
            df.groupBy(*self.keys)
            .agg(top_row, *agg_exprs)
            .select(*self.keys, "_winner.*", *self.totals)
        )


@dataclass(frozen=True)
class Merging:
    """A table's merge configuration. Rule scopes must not overlap, and rows outside every scope are append-only.

    Attributes:
        visible: an SQL predicate selecting the rows exposed to readers. Other rows, such as tombstones, stay stored.
        hidden: internal columns needed only by the rules and the writer.
    """

    rules: Sequence[MergeRule] = ()
    visible: str = "true"
    hidden: Sequence[str] = ()

    @classmethod
    def from_dict(cls, data: Mapping) -> "Merging":
        """Deserialize the output of ``dataclasses.asdict``."""
        return cls(
            [MergeRule(**rule) for rule in data["rules"]],
            data["visible"],
            data["hidden"],
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        """Apply all merge rules to ``df``, dropping superseded rows."""
        if not self.rules:
            return df
        out_of_scope_df = df.filter(
            " AND ".join(f"NOT ({rule.scope})" for rule in self.rules)
        )
        return union_all([out_of_scope_df, *(rule.reduce(df) for rule in self.rules)])

    def show(self, reduced_df: DataFrame) -> DataFrame:
        """Return the visible rows of a reduced DataFrame, without hidden columns."""
        return (
            reduced_df.filter(self.visible).drop(*self.hidden)
            if self.rules
            else reduced_df
        )

    def survivors(self, df: DataFrame, condition: str) -> DataFrame:
        """Compute ``reduce(df).where(condition)``, shuffling only rows that share a key with a matching row."""
        matching_df = df.filter(condition)
        other_df = df.filter(f"NOT ({condition})")
        same_key_dfs = (rule.matched(other_df, matching_df) for rule in self.rules)
        return self.reduce(union_all([matching_df, *same_key_dfs])).filter(condition)

    def displaced(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are superseded by a row in ``updates_df``."""
        return union_all(
            [
                df.limit(0),
                *(rule.matched(df, rule.ranked(updates_df)) for rule in self.rules),
            ]
        )
