"""Language identification with a byte-level convolutional network trained on the corpus's own labels.

A softmax over languages alone would assign every text to one of them. The network therefore learns an extra,
final class from synthetic noise, which captures other scripts, encoded data and random letters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.functions.expressions import mapped
from linkwright.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from linkwright.llm.ragged import Ragged
from linkwright.llm.tasks import TEXT_EXPR, apply_text_udf, expand_struct
from linkwright.llm.words import lower_ascii

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_HAS_LETTER = rf"{TEXT_EXPR} RLIKE '\\p{{L}}'"
_EXCERPT_BYTES = 2 * WINDOW_BYTES
# Smoothing: each text is credited with this many extra bytes of a known language, so that a single unusual
# word cannot get it rejected.
_MIN_RELIABLE_BYTES = WINDOW_BYTES // 4


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that averages class probabilities over a text's windows, weighted by window length.

    Text is never truncated, and ties are broken by language sort order. Rows are processed independently,
    without a shuffle, so duplicates are preserved and empty input gives empty output. Other columns, null or
    not, pass through unless an output column has the same name.
    """

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred`, its `score`, and `known`, the combined score of all languages.

        They are `und`, 0 and 0 if the text is null or has no letters, or if the model has no trained languages.
        """
        return expand_struct(docs, self._verdict())

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents whose top language scores at least `min_score`, leaving their columns unchanged.

        Texts without letters are always dropped. A model with no trained languages keeps all other rows.
        """
        return self._keep(docs, "score", min_score)

    def keep_known(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Like `keep_identified`, but use the combined score of all known languages to allow mixed-language text."""
        return self._keep(docs, "known", min_score)

    def _keep(self, docs: DataFrame, score_field: str, threshold: float) -> DataFrame:
        with_letters_df = docs.filter(_HAS_LETTER)
        return (
            with_letters_df.filter(self._verdict()[score_field] >= threshold)
            if self.languages
            else with_letters_df
        )

    def _verdict(self) -> Column:
        undetermined = F.expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, 0D AS known)"
        )
        if not self.languages:
            return undetermined
        prediction = apply_text_udf(
            self._vote, "struct<lang_pred: string, score: double, known: double>"
        )
        return F.when(F.expr(_HAS_LETTER), prediction).otherwise(undetermined)

    def _vote(self, texts: pa.Array) -> pa.Array:
        windows, text_indices, lengths = split_into_windows(
            lower_ascii(Ragged.of_texts(texts))
        )
        weighted_probs = self.network.probabilities(windows) * lengths[:, None]
        votes = np.column_stack(
            [
                np.bincount(text_indices, column, len(texts))
                for column in weighted_probs.T
            ]
        )
        language_votes = votes[:, :-1]
        noise_votes = votes[:, -1]
        total_votes = votes.sum(axis=1)
        predictions = pa.array(self.languages).take(language_votes.argmax(axis=1))
        scores = [
            language_votes.max(axis=1) / np.maximum(total_votes, 1),
            1 - noise_votes / (total_votes + _MIN_RELIABLE_BYTES),
        ]
        return pa.StructArray.from_arrays(
            [predictions, *scores], ["lang_pred", "score", "known"]
        )


def fit_language_model(
    docs: DataFrame, max_samples: int = 20_000, steps: int = 500, seed: int = 0
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_samples` documents, sampled evenly across languages.

    Each document contributes a two-window excerpt from a random offset, so about 5 MB is collected to the driver
    by default. The sample depends only on the rows and the seed. Rows with a null or `und` language, or without
    letters, are ignored. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs.selectExpr("doc_id", "string(lang) AS lang", "text").filter(
        f"lang != '{UNDETERMINED}'"
    )
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")

    sample_rate = mapped(
        "lang",
        {
            lang: max_samples / len(lang_counts) / count
            for lang, count in lang_counts.items()
        },
        "double",
    )
    hashed_df = labelled_df.filter(_HAS_LETTER).withColumn(
        "draw", F.expr(f"pmod(xxhash64({seed}, doc_id, text), {2**53})")
    )
    start = (
        f"1 + pmod(draw, greatest(1, octet_length({TEXT_EXPR}) - {_EXCERPT_BYTES - 1}))"
    )
    excerpts_df = hashed_df.filter(f"draw < {2**53} * {sample_rate}").selectExpr(
        "draw",
        "lang",
        f"substring(binary({TEXT_EXPR}), int({start}), {_EXCERPT_BYTES}) AS excerpt",
    )
    sample = excerpts_df.orderBy("draw", "lang").limit(max_samples).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = lower_ascii(Ragged.of_texts(sample["excerpt"].combine_chunks()))
    windows, text_indices, _ = split_into_windows(texts)
    noise = _generate_noise_windows(
        texts.values, (len(windows) // len(languages), windows.shape[1]), seed
    )
    window_labels = np.append(labels[text_indices], np.full(len(noise), len(languages)))
    return LanguageModel(
        tuple(languages),
        ByteNetwork.train(np.vstack([windows, noise]), window_labels, steps, seed),
    )


def _generate_noise_windows(
    corpus_bytes: np.ndarray, shape: tuple[int, int], seed: int
) -> np.ndarray:
    """Generate noise windows by sampling from `corpus_bytes`, a random byte range, or a mix of both."""
    rng = np.random.default_rng(seed)
    per_window_shape = (shape[0], 1)
    range_start = rng.integers(0x20, 0xE0, per_window_shape)
    random_bytes = rng.integers(
        range_start,
        np.minimum(range_start + rng.integers(16, 128, per_window_shape), 0xF5),
        shape,
        np.uint8,
    )
    use_random = rng.random(shape, np.float32) < rng.uniform(
        -0.5, 1.5, per_window_shape
    )
    return np.where(use_random, random_bytes, rng.choice(corpus_bytes, shape))
