"""Detect license notices in documents by word-level alignment against templates."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkwright.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from linkwright.llm.patience import align
from linkwright.llm.tasks import apply_text_udf

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
# Maximum notice length as a multiple of the template length, to allow for inserted words.
_MAX_SPAN_FACTOR = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `notices` column, plus the `license` and `coverage` of the best notice (null if there is none).

    Each notice has a `license`, a `coverage` (the fraction of template words aligned), and `start` and `end`
    offsets in zero-based code points. Matching ignores case, punctuation and line breaks. Overlapping matches
    are resolved by most aligned words, then highest coverage, then license name. The best notice is the one
    with the highest coverage, with ties broken by earliest position.

    Null and empty texts have no notices, and long texts are not truncated. Rows are scanned independently,
    without a shuffle, so duplicates are preserved and empty input gives empty output. Other columns, including
    nulls, pass through unless an output column has the same name.
    """
    matchers = [_TemplateMatcher(template, min_coverage) for template in templates]
    cue_pattern = "|".join(sorted({matcher.cue for matcher in matchers}))
    arrow_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        # Every match contains its template's first keyword (the cue), so skip tokenizing texts without one.
        has_cue = pc.match_substring_regex(
            texts, f"(^|[^a-z])({cue_pattern})([^a-z]|$)", ignore_case=True
        ).to_pylist()
        return pa.array(
            [
                _find_notices(texts[i].as_py(), matchers) if hit else []
                for i, hit in enumerate(has_cue)
            ],
            arrow_type,
        )

    best_notice = F.expr(
        "array_max(transform(notices, each -> struct(each.coverage, -each.start, each.license)))"
    )
    scanned = docs.withColumn("notices", apply_text_udf(scan_batch, _NOTICES_SCHEMA))
    return scanned.withColumns(
        {"license": best_notice["license"], "coverage": best_notice["coverage"]}
    )


class _TemplateMatcher:
    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.license = template.license
        self.words = _WORD_PATTERN.findall(template.text.lower())
        keywords = _WORD_PATTERN.findall(template.marks.lower())
        if not keywords or not set(keywords) <= set(self.words):
            raise ValueError(
                f"a template of {template.license} needs marks that occur in its text"
            )
        self.cue, self._marks = keywords[0], set(keywords)
        self._bag = Counter(self.words)
        self._min_coverage = min_coverage

    def matches(
        self, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[list[int]]:
        """Yield the positions of each match's aligned words in the text."""
        if not self._marks <= word_positions.keys():
            return
        for template_pos in (
            pos for pos, word in enumerate(self.words) if word == self.cue
        ):
            for text_pos in word_positions[self.cue]:
                # The narrow window avoids aligning across similar adjacent notices.
                for span_factor in (1, _MAX_SPAN_FACTOR):
                    start = max(0, text_pos - span_factor * template_pos)
                    window = words[
                        start : text_pos
                        + 1
                        + span_factor * (len(self.words) - template_pos - 1)
                    ]
                    if aligned := self._aligned(window):
                        yield [start + offset for offset in aligned]

    def _aligned(self, window: list[str]) -> list[int] | None:
        if (Counter(window) & self._bag).total() / len(self.words) < self._min_coverage:
            return None
        aligned = [pos for pos, _ in align(window, self.words)]
        meets_coverage = len(aligned) / len(self.words) >= self._min_coverage
        return (
            aligned
            if meets_coverage and self._marks <= {window[pos] for pos in aligned}
            else None
        )


def _find_notices(text: str, matchers: Sequence[_TemplateMatcher]) -> list[dict]:
    tokens = list(_WORD_PATTERN.finditer(text))
    words = [token[0].lower() for token in tokens]
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)

    ranked_matches = sorted(
        (
            -len(aligned),
            len(matcher.words),
            matcher.license,
            aligned[-1] - aligned[0],
            aligned[0],
        )
        for matcher in matchers
        for aligned in matcher.matches(words, word_positions)
    )
    notices, used_positions = [], set()
    for negated_count, template_length, license_id, extent, first_pos in ranked_matches:
        match_positions = range(first_pos, first_pos + extent + 1)
        if used_positions.isdisjoint(match_positions):
            used_positions.update(match_positions)
            span = {
                "start": tokens[first_pos].start(),
                "end": tokens[match_positions[-1]].end(),
            }
            notices.append(
                {
                    "license": license_id,
                    "coverage": -negated_count / template_length,
                    **span,
                }
            )
    return sorted(notices, key=lambda notice: notice["start"])
