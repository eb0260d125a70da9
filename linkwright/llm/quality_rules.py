"""Heuristic quality filtering: a table of thresholds, compiled into one expression of built-in functions.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A. Each text is judged where it is
read, so there is no shuffle and no Python.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.functions.expressions import let, literal
from linkwright.llm.tasks import TEXT_EXPR, expand_struct
from linkwright.llm.words import STOP_WORDS, SYMBOLS, WORD_PATTERN

# Each ratio, with the counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """The range, ends included, in which a count or ratio must lie."""

    measure: str
    least: float | None = None
    most: float | None = None


PROSE_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("stop_word_ratio", least=0.04),
    QualityRule("repeat_word_ratio", most=0.5),
    QualityRule("dup_line_ratio", most=0.4),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, its `RATIOS`, the measures of its `failed_rules`, and whether it `passed` all.

    The counts are `n_words`; `word_chars`, the code points in them; `n_symbols`; `n_stop_words`;
    `n_repeat_words`, the words in runs of three that occur more than once; `n_lines`, of lines with a word;
    and among those `n_dup_lines`, `n_bullet_lines` and `n_ellipsis_lines`.

    A null text is an empty one: its counts are 0 and its ratios null, and a null breaks no rule. A value on
    a threshold passes. Texts of any length are read whole, in n log n time. Every row gives one row, so
    repeated rows stay and no rows give none. Other columns, null or not, pass through unless a result
    takes their name.
    """
    counts = {
        name: f"bigint({count})"
        for name, count in _build_count_exprs(stop_words).items()
    }
    measures = {name: f"counts.{name}" for name in counts}
    measures |= {
        name: f"try_divide(counts.{part}, counts.{whole})"
        for name, (part, whole) in RATIOS.items()
    }
    if unknown := {rule.measure for rule in rules} - set(measures):
        raise ValueError(f"no such measures: {sorted(unknown)}")

    words = f"regexp_extract_all(body, {literal(WORD_PATTERN)}, 0)"
    lines = f"filter(split(body, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    counted = let(
        "body",
        TEXT_EXPR,
        let("words", words, let("lines", lines, _build_struct_expr(counts))),
    )
    failures = ", ".join(
        [
            "string(NULL)",
            *(_build_failure_expr(rule, measures[rule.measure]) for rule in rules),
        ]
    )
    verdict = _build_struct_expr(
        {**measures, "failed_rules": "failed", "passed": "size(failed) = 0"}
    )
    judged = let("failed", f"array_compact(array({failures}))", verdict)
    return expand_struct(docs, F.expr(let("counts", counted, judged)))


def _build_count_exprs(stop_words: Collection[str]) -> dict[str, str]:
    """Expressions over a text's `body`, `words` and `lines`."""
    listed = ", ".join(map(literal, sorted(stop_words))) or "NULL"
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(body, {literal(f'[{SYMBOLS}]')})",
        "n_stop_words": f"size(filter(words, word -> lower(word) IN ({listed})))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_build_repeated_words_expr()})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }


def _build_repeated_words_expr() -> str:
    """Sorting the runs, each followed by its position, makes equal runs neighbours."""
    placed = "transform(sequence(0, size(words) - 3), i -> concat_ws(' ', words[i], words[i + 1], words[i + 2], i))"
    runs = "transform(placed, run -> substring_index(run, ' ', 3))"
    repeated = "filter(placed, (run, i) -> runs[i] = get(runs, i - 1) OR runs[i] = get(runs, i + 1))"
    starts = f"transform({repeated}, run -> int(substring_index(run, ' ', -1)))"
    covered = f"size(array_distinct(flatten(transform({starts}, i -> array(i, i + 1, i + 2)))))"
    return let("placed", f"sort_array({placed})", let("runs", runs, covered))


def _build_failure_expr(rule: QualityRule, value: str) -> str:
    return f"if({value} < {literal(rule.least)} OR {value} > {literal(rule.most)}, {literal(rule.measure)}, NULL)"


def _build_struct_expr(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
