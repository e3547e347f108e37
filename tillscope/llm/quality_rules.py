"""Rule-based quality filtering with cost-based ordering and short-circuit evaluation.

A sample is profiled to find the cost of each measure and which documents each rule rejects. Rules
are then ordered by marginal rejections per marginal cost, and each runs only on texts that passed
all earlier rules. The order affects run time and which rule is reported, never which rows are kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.errors import require_columns
from tillscope.llm.batches import apply_batch_udf, iter_slices
from tillscope.llm.documents import sanitize_text, with_struct_fields
from tillscope.llm.text_measures import MEASURE_BY_COLUMN, Measure

# Nominal cost of a rule whose counts are all already computed; avoids division by zero.
_MIN_SECONDS = 1e-9


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` takes one array per name in `counts` and returns a failure mask."""

    name: str
    counts: tuple[str, ...]
    rejects: Callable[..., np.ndarray]

    @property
    def measures(self) -> set[str]:
        """Names of the measures that compute this rule's counts."""
        return {MEASURE_BY_COLUMN[column].__name__ for column in self.counts}


TOO_SHORT = Rule("too_short", ("n_words",), lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda repeated, words: 100 * repeated > 50 * words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: 100 * symbols > 10 * words,
    ),
    Rule(
        "shouting",
        ("n_capital_words", "n_words"),
        lambda upper, words: 100 * upper > 50 * words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda dups, lines: 100 * dups > 50 * lines,
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
)


@dataclass(frozen=True)
class Profile:
    """Sample statistics: CPU seconds per measure and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by the number of remaining documents they reject per second.

        Measures computed for an earlier rule add no cost. Ties keep their input order.
        """
        ordered, pending, computed, remaining = (
            [],
            list(rules),
            set(),
            dict(self.failures),
        )

        def rejections_per_second(rule: Rule) -> float:
            rejected = sum(
                count for failed, count in remaining.items() if rule.name in failed
            )
            cost = sum(
                self.seconds.get(measure, 0) for measure in rule.measures - computed
            )
            return rejected / (cost + _MIN_SECONDS)

        while pending:
            best = max(pending, key=rejections_per_second)
            pending.remove(best)
            ordered.append(best)
            computed |= best.measures
            remaining = {
                failed: n for failed, n in remaining.items() if best.name not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 5_000,
    seed: int = 0,
) -> Profile:
    """Profile every rule on the executors, using a uniform sample of about `sample_rows` rows."""
    require_columns(docs, ["text"], "documents")
    measures = list(
        {MEASURE_BY_COLUMN[column]: None for rule in rules for column in rule.counts}
    )
    measure_names = [measure.__name__ for measure in measures]
    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed)
    profiled = sample.select(sanitize_text()).mapInArrow(
        partial(_try_all, rules, measures),
        ", ".join(
            ["failed array<string>", *[f"{name} double" for name in measure_names]]
        ),
    )
    time_aggs = [F.sum(name).alias(name) for name in measure_names]
    stats = (
        profiled.groupBy("failed")
        .agg(F.count("*").alias("documents"), *time_aggs)
        .collect()
    )
    return Profile(
        {name: sum(row[name] for row in stats) for name in measure_names},
        {frozenset(row.failed): row.documents for row in stats},
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    profile: Profile | None = None,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first rule to fail) and the counts named in `report`.

    Reported counts are computed for every text, and other counts only when a rule needs them. Null
    or blank texts have zero counts. Rows are evaluated independently, so ids and duplicates have no
    effect. If `profile` is omitted, `docs` is profiled first. Documents are not shuffled. Texts are
    never truncated, empty input gives empty output, and existing output columns are replaced.
    """
    return with_struct_fields(docs, _rule_result_column(docs, rules, report, profile))


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, profile: Profile | None = None
) -> DataFrame:
    """Return the rows that `apply_rules` marks as kept, with their columns unchanged."""
    return docs.filter(_rule_result_column(docs, rules, (), profile)["kept"])


def run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    """Apply rules in the given order, computing counts only for texts not yet rejected."""
    counts: dict[str, np.ndarray] = {}
    active_rows, rejected_by = np.arange(len(texts)), np.full(len(texts), None)

    def get_counts(name: str) -> np.ndarray:
        if name not in counts:
            for column, values in MEASURE_BY_COLUMN[name](
                texts.take(active_rows)
            ).items():
                counts[column] = np.zeros(len(texts), np.int64)
                counts[column][active_rows] = values
        return counts[name][active_rows]

    reported = [get_counts(name) for name in report]
    for rule in rules:
        if not len(active_rows):
            break
        failed = rule.rejects(*map(get_counts, rule.counts))
        rejected_by[active_rows[failed]] = rule.name
        active_rows = active_rows[~failed]
    rule_names = pa.array(rejected_by, pa.string())
    fields = [*report, "rejected_by", "kept"]
    return pa.StructArray.from_arrays(
        [*reported, rule_names, rule_names.is_null()], fields
    )


def _rule_result_column(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str],
    profile: Profile | None,
) -> Column:
    ordered_rules = (profile or profile_rules(docs, rules)).order(rules)
    fields = [
        *[f"{name}: long" for name in report],
        "rejected_by: string",
        "kept: boolean",
    ]
    cascade = partial(run_cascade, ordered_rules, report)
    return apply_batch_udf(
        lambda: cascade, f"struct<{', '.join(fields)}>", sanitize_text()
    )


def _try_all(
    rules: Sequence[Rule],
    measures: Sequence[Measure],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's failed rules and its share of each measure's CPU time."""
    for texts in (
        batch[0][row_slice] for batch in batches for row_slice in iter_slices(batch[0])
    ):
        counts, seconds = {}, {}
        for measure in measures:
            start_time = time.thread_time()
            counts |= measure(texts)
            seconds_per_text = (time.thread_time() - start_time) / len(texts)
            seconds[measure.__name__] = np.full(len(texts), seconds_per_text)
        masks = {
            rule.name: rule.rejects(*map(counts.get, rule.counts)) for rule in rules
        }
        failed = [
            [name for name in masks if masks[name][row]] for row in range(len(texts))
        ]
        yield pa.record_batch(
            {"failed": pa.array(failed, pa.list_(pa.string())), **seconds}
        )
