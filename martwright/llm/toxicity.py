"""Score toxicity with a k-nearest-neighbour classifier over labelled documents.

Toxicity usually comes from a few words, so cosine similarity over all words would measure topic
instead. As is usual for nearest-neighbour text classifiers (Yang and Pedersen, 1997), feature
selection limits the vocabulary to the words and stems that predict the label. One extra term counts
all words, so that an isolated match has less weight in a long text than in a short one.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    lit,
    log,
    split,
    transform,
    when,
)

from martwright.llm.batches import (
    Batches,
    split_batches_by_text_size,
    compute_group_offsets,
    split_words,
)
from martwright.llm.block_max import BlockMaxIndex, SparseVector
from martwright.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    document_key,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from martwright.llm.sampling import bounded_sample
from martwright.sources.scratch import ScratchScope, materialize

# A neighbour's vote weight is cosine similarity / (cosine distance + _DISTANCE_FLOOR).
_DISTANCE_FLOOR = 0.1
# Weight of a non-toxic pseudo-neighbour, so that a few distant neighbours cannot decide the vote.
_CONFIDENCE_Z_SCORE = 3.0
_RIDGE_PENALTY = 0.01
_ALL_WORDS_TERM_ID = 0
_BATCH_BYTES = 4 << 20
_VOTES_SCHEMA = f"""
    {DOC_KEY} {DOC_KEY_TYPE}, vote double, terms array<int>,
    evidence array<struct<example_id: bigint, cosine: double, toxic: boolean>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for feature selection and nearest-neighbour voting.

    Attributes:
        max_examples: Maximum number of labelled examples, sampled by hash. Together with
            ``max_terms``, this bounds the size of the index sent to every task.
        max_terms: Maximum vocabulary size. The most significant words and stems are kept.
        stem_lengths: Prefix lengths used as stems, to match other forms of the same word.
        min_lift: Minimum ratio of a term's frequency in toxic examples to that in clean ones.
        min_significance: Minimum G statistic for that difference. 10.83 is p < 0.001.
        neighbours: Number of nearest examples that vote.
        evidence: Number of those examples to report.
    """

    max_examples: int = 30_000
    max_terms: int = 2_048
    stem_lengths: tuple[int, ...] = (4, 6)
    min_lift: float = 5.0
    min_significance: float = 10.83
    neighbours: int = 15
    evidence: int = 3


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each input row's ``doc_id``, ``score`` (0 to 1), supporting evidence and ``doc_key``.

    ``labels`` marks each ``doc_id`` as ``toxic`` (1) or not (0). The labelled texts come from
    ``labelled_docs``, which defaults to ``docs``. The nearest examples by exact TF-IDF cosine
    similarity cast a distance-weighted vote, which is calibrated to a probability using
    leave-one-out votes on the examples. Document frequencies cover all of ``docs`` and the
    examples. ``evidence`` lists the nearest examples, and ``telling_terms`` lists the vocabulary
    terms found in the document. Identical texts get identical scores.

    Null and empty texts have no neighbours and get the lowest score; long texts are not truncated.
    Duplicate rows and rows with a null id are scored normally. Labels that contain a null or match
    no document are ignored, and an id with conflicting labels counts as toxic. With no examples,
    all scores are 0. Other columns are ignored, and empty input gives empty output.
    """
    with ScratchScope() as scope:
        examples = _sample_examples(
            docs if labelled_docs is None else labelled_docs, labels, settings
        )
        terms = _select_discriminative_terms(examples, settings)
        doc_terms = materialize(_count_terms(select_keyed_texts(docs), terms, settings))
        example_terms = materialize(_count_terms(examples, terms, settings))
        corpus = doc_terms.select("terms")
        if labelled_docs is not None:
            corpus = corpus.union(
                example_terms.join(doc_terms, DOC_KEY, "left_anti").select("terms")
            )
        scorer = _KnnScorer(
            example_terms.toArrow(), _compute_idf(corpus, len(terms) + 1), settings
        )
        calibration = example_terms.mapInArrow(
            scorer.try_examples, "vote double, toxic boolean"
        ).toArrow()
        slope, intercept = _fit_platt_scaling(
            calibration["vote"].to_numpy(), calibration["toxic"].to_numpy()
        )
        vocabulary = split(lit(" ".join(terms)), " ")
        return scope.keep(
            doc_terms.mapInArrow(scorer.vote, _VOTES_SCHEMA).select(
                f"{DOC_KEY}.doc_id",
                (1 / (1 + exp(-(col("vote") * slope + intercept)))).alias("score"),
                transform(
                    array_remove("terms", _ALL_WORDS_TERM_ID),
                    lambda term_id: element_at(vocabulary, term_id),
                ).alias("telling_terms"),
                "evidence",
                DOC_KEY,
            )
        )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    threshold: float = 0.5,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the documents that score below the threshold, keeping all columns."""
    scores = score_toxicity(docs, labels, labelled_docs, settings)
    return exclude_documents(docs, scores.filter(col("score") >= threshold))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return a bounded sample of labelled examples with ``doc_key``, ``text`` and ``toxic``.

    Examples are deduplicated by MinHash and label. Otherwise, copies of one toxic text would make
    all of its rare words look discriminative and would dominate the vote.
    """
    valid_labels = materialize(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(valid_labels, "doc_id", settings.max_examples)
    labelled = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    min_hash = (
        "array_min(transform(words, (word, at) -> xxhash64(slice(words, at + 1, 5))))"
    )
    sample = materialize(
        deduped.withColumn("words", split("text", " ")).select(
            document_key(), "toxic", "text", expr(min_hash).alias("min_hash")
        )
    )
    canonical_keys = sample.groupBy("min_hash", "toxic").agg(
        F.min(DOC_KEY).alias(DOC_KEY)
    )
    return sample.join(
        broadcast(materialize(canonical_keys)), DOC_KEY, "left_semi"
    ).drop("min_hash")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words of all texts and the row index of each word."""
    unpunctuated = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]+", " ")
    words, offsets = split_words(pc.utf8_lower(unpunctuated))
    return words, np.repeat(np.arange(len(texts)), np.diff(offsets))


def _generate_word_forms(
    words: pa.Array, stem_lengths: Sequence[int]
) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length as ``stem*`` (null for shorter words)."""
    yield words
    for length in stem_lengths:
        stems = pc.utf8_replace_slice(words, length, sys.maxsize, "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Return the words and stems overrepresented in toxic examples, most significant first."""
    total, toxic_total = examples.agg(F.count("*"), count_if("toxic")).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        counts = (successes, trials - successes)
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in counts
        )

    n_docs, n_toxic = col("holders"), col("toxic")
    split_loglik = log_likelihood(n_toxic, n_docs) + log_likelihood(
        toxic_total - n_toxic, total - n_docs
    )
    g_statistic = F.round(
        2 * (split_loglik - log_likelihood(lit(toxic_total), lit(total))), 6
    )
    count_documents = partial(_count_documents_by_term, settings.stem_lengths)
    ranked = (
        examples.mapInArrow(
            count_documents, "term string, holders bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .filter(
            n_toxic * (total - toxic_total)
            >= (n_docs - n_toxic) * toxic_total * settings.min_lift
        )
        .filter(g_statistic >= settings.min_significance)
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked.take(settings.max_terms)]


def _count_documents_by_term(stem_lengths: Sequence[int], batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        words, rows = _tokenize(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for form in map(
            pc.dictionary_encode, _generate_word_forms(words.dictionary, stem_lengths)
        ):
            vocab_size = len(form.dictionary)
            terms = _map_word_ids(form.indices, words)
            pair_rows, pair_terms, _ = _count_row_term_pairs(
                rows[terms >= 0], terms[terms >= 0], vocab_size
            )
            yield pa.record_batch(
                {
                    "term": form.dictionary.cast(batch["text"].type),
                    "holders": np.bincount(pair_terms, minlength=vocab_size),
                    "toxic": np.bincount(
                        pair_terms[is_toxic[pair_rows]], minlength=vocab_size
                    ),
                }
            )


def _map_word_ids(ids: pa.Array, words: pa.DictionaryArray) -> np.ndarray:
    """Map each word to the id of its dictionary entry. Null ids become -1."""
    return ids.fill_null(-1).to_numpy()[words.indices.to_numpy()]


def _count_row_term_pairs(
    rows: np.ndarray, terms: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, term) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows * vocab_size + terms, return_counts=True)
    return *np.divmod(pairs, max(vocab_size, 1)), counts


def _count_terms(
    texts: DataFrame, vocabulary: list[str], settings: ToxicitySettings
) -> DataFrame:
    """Replace ``text`` with its ``terms`` and their ``counts``. Vocabulary ids start at 1."""
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    schema = f"{passthrough_ddl}, terms array<int>, counts array<int>"
    return texts.mapInArrow(
        partial(_count_terms_in_batches, vocabulary, settings.stem_lengths), schema
    )


def _count_terms_in_batches(
    vocabulary: list[str], stem_lengths: Sequence[int], batches: Batches
) -> Batches:
    vocab_array = pa.array(vocabulary, pa.large_string())
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        words, rows = _tokenize(batch["text"])
        lengths = np.bincount(rows)
        nonempty_rows = np.flatnonzero(lengths)
        matches = [(nonempty_rows, np.full(len(nonempty_rows), _ALL_WORDS_TERM_ID))]
        for form in _generate_word_forms(words.dictionary, stem_lengths):
            terms = _map_word_ids(pc.index_in(form, vocab_array), words) + 1
            matches.append((rows[terms > 0], terms[terms > 0]))
        rows, terms, counts = _count_row_term_pairs(
            *np.hstack(matches), len(vocabulary) + 1
        )
        counts[terms == _ALL_WORDS_TERM_ID] = lengths[nonempty_rows]
        offsets = compute_group_offsets(rows, len(batch))
        result = batch.drop_columns("text")
        for name, values in (("terms", terms), ("counts", counts)):
            lists = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            result = result.append_column(name, lists)
        yield result


def _compute_idf(doc_terms: DataFrame, vocab_size: int) -> np.ndarray:
    frequencies = np.zeros(vocab_size)
    # Collects only one row per term.
    for term_id, n_docs in (
        doc_terms.select(explode("terms")).groupBy("col").count().collect()
    ):
        frequencies[term_id] = n_docs
    return 1 + np.log((1 + frequencies[_ALL_WORDS_TERM_ID]) / (1 + frequencies))


class _KnnScorer:
    """A k-NN scorer backed by a block-max index of the examples. Every task gets a copy."""

    def __init__(
        self, examples: pa.Table, idf: np.ndarray, settings: ToxicitySettings
    ) -> None:
        self._idf, self._settings = idf, settings
        examples = examples.flatten().sort_by(
            [(f"{DOC_KEY}.text_hash", "ascending"), (f"{DOC_KEY}.doc_id", "ascending")]
        )
        vectors = [
            self._vector(*bag)
            for batch in examples.to_batches()
            for bag in _iter_bags_of_words(batch)
        ]
        # Cluster examples by dominant term, which keeps the upper bounds of the other blocks low.
        dominant_terms = [_get_dominant_term(*vector) for vector in vectors]
        order = np.array(
            sorted(range(len(vectors)), key=dominant_terms.__getitem__), np.int64
        )
        self._ids = examples[f"{DOC_KEY}.doc_id"].to_numpy()[order]
        self._is_toxic = examples["toxic"].to_numpy()[order]
        self._index = BlockMaxIndex([vectors[row] for row in order], len(idf))

    def vote(self, batches: Batches) -> Batches:
        """Yield each document's weighted vote and its nearest examples."""

        @lru_cache(maxsize=10_000)
        def score_document(*bag: tuple[int, ...]) -> tuple[float, list[tuple]]:
            rows, cosines = self._index.nearest(
                *self._vector(*bag), self._settings.neighbours
            )
            top_rows = rows[: self._settings.evidence]
            evidence = zip(
                self._ids[top_rows],
                cosines,
                self._is_toxic[top_rows].tolist(),
                strict=False,
            )
            return self._toxic_share(rows, cosines), list(evidence)

        fields = [
            ("example_id", pa.int64()),
            ("cosine", pa.float64()),
            ("toxic", pa.bool_()),
        ]
        for batch in batches:
            results = [score_document(*bag) for bag in _iter_bags_of_words(batch)]
            evidence = [neighbours for _, neighbours in results]
            yield pa.record_batch(
                {
                    DOC_KEY: batch[DOC_KEY],
                    "vote": pa.array([vote for vote, _ in results], pa.float64()),
                    "terms": batch["terms"],
                    "evidence": pa.array(evidence, pa.list_(pa.struct(fields))),
                }
            )

    def try_examples(self, batches: Batches) -> Batches:
        """Yield each example's leave-one-out vote and its true label."""

        @lru_cache(maxsize=10_000)
        def find_neighbours(*bag: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            return self._index.nearest(
                *self._vector(*bag), self._settings.neighbours + 1
            )

        def score_leave_one_out(held_out_id: int, bag: tuple) -> float:
            rows, cosines = find_neighbours(*bag)
            other_indices = np.flatnonzero(self._ids[rows] != held_out_id)[
                : self._settings.neighbours
            ]
            return self._toxic_share(rows[other_indices], cosines[other_indices])

        for batch in batches:
            votes = map(
                score_leave_one_out,
                batch[DOC_KEY].field("doc_id").to_pylist(),
                _iter_bags_of_words(batch),
            )
            yield pa.record_batch(
                {"vote": pa.array(votes, pa.float64()), "toxic": batch["toxic"]}
            )

    def _vector(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> SparseVector:
        term_ids = np.array(terms, np.int64)
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return term_ids, weights / math.hypot(*weights)

    def _toxic_share(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        weights = cosines / (1 - cosines + _DISTANCE_FLOOR)
        return float(
            weights[self._is_toxic[rows]].sum() / (weights.sum() + _CONFIDENCE_Z_SCORE)
        )


def _iter_bags_of_words(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Yield each row's term ids and counts."""
    terms, counts = (
        batch[name].flatten().to_numpy().tolist() for name in ("terms", "counts")
    )
    ends = np.cumsum(batch["terms"].value_lengths().to_numpy()).tolist()
    for start, end in pairwise([0, *ends]):
        yield tuple(terms[start:end]), tuple(counts[start:end])


def _get_dominant_term(terms: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """Return the vector's top-weighted vocabulary term and its weight, or zeros if it has none."""
    weighted_terms = zip(weights[1:].tolist(), terms[1:].tolist(), strict=True)
    weight, term = max(weighted_terms, default=(0.0, _ALL_WORDS_TERM_ID))
    return term, weight


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the slope (>= 0) and intercept of a sigmoid from vote to probability (Platt, 1999)."""
    if not len(votes):
        return 0.0, -math.inf
    order = np.lexsort((is_toxic, votes))
    votes, is_toxic = votes[order], is_toxic[order]
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    # Smooth the targets to keep the coefficients finite when the votes are perfectly separable.
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(30):
        fitted = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * fitted * (1 - fitted)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, features.T @ (fitted - targets) + _RIDGE_PENALTY * coefs
        )
    if coefs[0] <= 0:
        return 0.0, math.log(targets.mean() / (1 - targets.mean()))
    return float(coefs[0]), float(coefs[1])
