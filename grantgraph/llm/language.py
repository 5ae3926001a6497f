"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference time, each document is split map-side into
fixed-length windows that cover the full text, and the window probabilities are averaged. An extra noise class,
trained on random bytes, absorbs the probability mass of out-of-distribution text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.arrays import iter_bounded_slices, flatten_bytes, run_indices
from grantgraph.llm.byte_cnn import WINDOW_BYTES, ByteCnn, extract_windows, train_cnn
from grantgraph.llm.columns import unwrap_row, wrap_row
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import top_rows
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EPSILON = 1e-30
# Byte ranges to sample noise from: printable ASCII and the bytes of multi-byte UTF-8 characters.
_NOISE_RANGES = ((0x20, 0x7F), (0x80, 0xF5))
_NOISE_BYTES = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, excluding the final noise class.

    If there was no training text, ``languages`` is empty and ``network`` is None.
    """

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each non-null text."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets) * pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        n_windows = -(-sizes // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        # Shift each text's last window back so that it is also full length.
        starts = np.minimum(
            run_indices(0, n_windows) * WINDOW_BYTES,
            np.maximum(sizes - WINDOW_BYTES, 0)[text_idx],
        )

        # Column 0 (undetermined) stays 0, so argmax selects it only when every language has zero probability.
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            probs = self.network.probabilities(
                extract_windows(data, offsets[text_idx] + starts, sizes[text_idx])
            )
            totals.T[1:] = [
                np.bincount(text_idx, column, len(texts))
                for column in probs.T[:-1] + _EPSILON
            ]
        labels = pa.array([UNDETERMINED, *self.languages]).take(totals.argmax(axis=1))
        scores = totals.max(axis=1) / np.maximum(n_windows, 1)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 8000,
    filters_per_width: int = 16,
    steps: int = 500,
    seed: int = 0,
    excerpt_chars: int = 512,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Training uses at most ``max_examples`` excerpts of ``excerpt_chars`` characters, taken at random offsets. The sample
    is stratified: each language gets an equal quota, drawn from its distinct texts, so duplicates and empty rows cannot
    skew it. The result is independent of row order. For dozens of languages, use more examples, filters and steps.
    """
    labelled = labelled.select(
        "text", "lang", F.xxhash64("text", F.lit(seed)).alias("draw")
    ).filter("lang IS NOT NULL")
    text_hashes = store(
        labelled.filter(F.col("text").rlike(_LETTER)).drop("text").distinct()
    )
    n_languages = text_hashes.select("lang").distinct().count()
    if n_languages > max_examples:
        raise ValueError(
            f"{n_languages} languages cannot be learned from {max_examples} examples"
        )
    sample_keys = top_rows(
        text_hashes, ["lang"], ["draw"], max_examples // max(n_languages, 1)
    )

    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))) + 1
    )
    random_excerpt = F.substring("text", start, excerpt_chars)
    fallback_excerpt = F.regexp_extract(
        "text", f"(?s){_LETTER}.{{0,{excerpt_chars - 1}}}", 0
    )
    excerpt = F.when(random_excerpt.rlike(_LETTER), random_excerpt).otherwise(
        fallback_excerpt
    )
    excerpts = labelled.join(F.broadcast(sample_keys), ["lang", "draw"]).select(
        "rank", "lang", excerpt.alias("text")
    )
    sample = (
        excerpts.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in excerpts.columns])
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["text"].combine_chunks())
    data = np.append(data, _generate_noise(seed))
    classes = np.append(classes, len(languages))
    network = train_cnn(
        data, np.append(offsets, len(data)), classes, filters_per_width, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language predicted from ``text`` as ``lang_pred``, and its mean window probability as ``lang_score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is untrained.
    Ties are broken by ascending language name. A bilingual text scores roughly the proportion of its dominant
    language, and a text in an unseen script scores near 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in iter_bounded_slices(texts)]
        )

    # Mark the UDF nondeterministic so that a downstream filter on the prediction does not run inference twice.
    rows = wrap_row(docs, found=predict.asNondeterministic()("text"))
    return unwrap_row(
        rows, lang_pred=F.col("found.lang"), lang_score=F.col("found.score")
    )


def _generate_noise(seed: int) -> np.ndarray:
    """Generate random bytes with roughly the same frequency of spaces as natural text."""
    rng = np.random.default_rng(seed)
    noise = np.concatenate(
        [rng.integers(*bounds, _NOISE_BYTES, np.uint8) for bounds in _NOISE_RANGES]
    )
    noise[rng.random(len(noise)) < 0.1] = ord(" ")
    return noise
